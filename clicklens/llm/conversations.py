"""Repair of chat conversations whose messages were lost, emptied, repeated or mislabelled.

A well-formed conversation is an optional system message followed by pairs of a
user and an assistant message.  Each message can be kept, given another role or
deleted, and empty messages can be inserted; every edit has a cost.  The
cheapest repair is a shortest path through a graph of (messages read, messages
inserted, role last written).  A path's weight is one whole number: its high digits
are the cost, and below them stands one digit of fixed width for each edit in order,
with zeros after the last.  The least number therefore settles cost first and
the spelling of the edits second, and nothing else decides.

A conversation streams through its task in order.  Only the best path to each
state is held, with a running digest of the messages that it writes, so a
conversation may be far longer than memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Edits in the order of their digits, 1 to 4: delete, insert, keep, rerole.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: Added when a truncated message is not deleted.
TRUNCATED_COST = 5
#: Insertions that one path may hold.  Deleting the other half of a pair is cheaper than
#: inserting its partner, so no cheapest repair holds one; two let a whole pair compete.
INSERTS = 2
#: Edits that a weight spells out before the live paths are numbered in their order instead.
SPELLED = 64
DIGIT = 3
#: Bits below the cost: the edits spelled out, and above them the number of a path.
BELOW_COST = DIGIT * SPELLED + 8

START, SYSTEM, USER, ASSISTANT = range(4)
#: Role initials that may follow each state, and the state that they lead to.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

#: A character that is no white space, and a text whose last such character ends a sentence.
VISIBLE = r"[^\x20\x09-\x0D]"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"

#: Conversations whose results are passed on together.
RESULT_ROWS = 1000

_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Message(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Path(NamedTuple):
    """The best way to one state: its weight, the edits spelled before, and what it has written."""

    weight: int
    earlier: tuple
    written: object


def _edges(state: int, message: Message | None) -> Iterator[tuple[int, int, int, str | None]]:
    """(edit, cost, next state, line written) of each edit that is possible in a state."""
    fillers = [(after, ROLES[initial]) for initial, after in NEXT[state].items() if initial in ROLES]
    for after, role in fillers:
        yield INSERT, COSTS[INSERT], after, f"{role}:"
    if message is None:
        return
    yield DELETE, COSTS[DELETE], state, None
    if message.fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED_COST if message.fault == "truncated" else 0
    after = NEXT[state].get(message.role[:1])
    if after is not None:
        yield KEEP, COSTS[KEEP] + extra, after, f"{message.role}:{message.text}"
    for after, role in fillers:
        yield REROLE, COSTS[REROLE] + extra, after, f"{role}:{message.text}"


def _spelling(weight: int) -> str:
    digits = (weight >> DIGIT * k & 7 for k in reversed(range(SPELLED)))
    return "".join(EDITS[d - 1] for d in digits if d)


def _numbered(paths: dict[tuple, Path]) -> dict[tuple, Path]:
    """Paths whose spelled edits have moved to ``earlier``, with a number that keeps their order."""
    mask = (1 << BELOW_COST) - 1
    order = {edits: n for n, edits in enumerate(sorted({p.weight & mask for p in paths.values()}))}
    return {key: Path((p.weight >> BELOW_COST) << BELOW_COST | order[p.weight & mask] << DIGIT * SPELLED,
                      (p.earlier, _spelling(p.weight)), p.written) for key, p in paths.items()}


def cheapest_repair(messages: Iterable[Message]) -> tuple[int, str, str]:
    """Cost, edits and SHA-256 of the ``role:text`` lines of the cheapest repair."""
    paths = {(0, START): Path(0, (), hashlib.sha256())}
    recent = deque(maxlen=INSERTS + 1)
    for step, newest in enumerate(chain(messages, [None] * INSERTS)):
        # Every path makes one edit in each step, so one that inserted messages reads later ones.
        recent.appendleft(newest)
        place = DIGIT * (SPELLED - 1 - step % SPELLED)
        best = {}
        for (inserted, state), path in paths.items():
            message = recent[inserted]
            edges = [(0, 0, state, None)] if message is None else []
            for edit, cost, after, line in chain(edges, _edges(state, message)):
                key = (inserted + (edit == INSERT), after)
                weight = path.weight + (cost << BELOW_COST) + (edit << place)
                if key[0] <= INSERTS and (key not in best or weight < best[key][0]):
                    best[key] = weight, path, state, line
        paths = {}
        for key, (weight, path, state, line) in best.items():
            written = path.written
            if line is not None:
                written = written.copy()
                written.update((line if state == START else "\n" + line).encode())
            paths[key] = Path(weight, path.earlier, written)
        if step % SPELLED == SPELLED - 1:
            paths = _numbered(paths)
    least = min((p for (_, state), p in paths.items() if state in COMPLETE), key=lambda p: p.weight)
    pieces, earlier = [_spelling(least.weight)], least.earlier
    while earlier:
        earlier, piece = earlier
        pieces.append(piece)
    return least.weight >> BELOW_COST, "".join(reversed(pieces)), least.written.hexdigest()


def repair_conversation(messages: Iterable[Message]) -> dict[str, int | str]:
    """Faults and cheapest repair of the messages of one conversation, given in order."""
    found = dict.fromkeys(_COUNTS, 0)
    first = last = before = None
    turns = 0

    def counted() -> Iterator[Message]:
        nonlocal first, last, before, turns
        for message in messages:
            if message.turn is not None:
                first = message.turn if first is None else first
                turns += message.turn != last
                last = message.turn
            if message.fault:
                found[message.fault] += 1
            initial = message.role[:1]
            found["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            yield message

    found["cost"], audit, digest = cheapest_repair(counted())
    found["gaps"] = 0 if first is None else last - first + 1 - turns
    return found | {"audit": audit, "repaired_sha256": digest}


def with_faults(conversations: DataFrame) -> DataFrame:
    """Messages with their first ``fault`` (blank, duplicate, truncated or null), all of a conversation together."""
    missing = F.lit(" ")
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", missing).alias("role"), F.coalesce("text", missing).alias("text"))
    # The window needs no shuffle of its own: its keys begin with the one that the rows are dealt by.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.col("copy") > 1, "duplicate") \
        .when(~F.col("text").rlike(FINISHED), "truncated")
    return rows.repartition("conv_id").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: faults of its messages, and its cheapest repair.

    ``gaps`` counts the turns missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count messages by their first fault, and ``illegal``
    neighbours whose roles cannot follow each other.  ``cost`` and ``audit`` give the
    cheapest edits (D, I, K, R) and ``repaired_sha256`` the digest of the repaired
    ``role:text`` lines.

    Messages are taken by turn, those without one first; messages of the same turn
    by role and text.  A missing role or text counts as one space.  Messages without a
    ``conv_id`` form one conversation.  An empty table gives an empty result.
    """
    ordered = with_faults(conversations).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text", "copy").select("conv_id", "turn", "role", "text", "fault")
    schema = T.StructType([conversations.schema["conv_id"], *[T.StructField(name, T.LongType()) for name in _COUNTS],
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    arrow_schema = to_arrow_schema(schema)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        results = ({"conv_id": conv_id} | repair_conversation(Message(*row[1:]) for row in group)
                   for conv_id, group in groupby(rows, key=lambda row: row[0]))
        for part in batched(results, RESULT_ROWS):
            yield pa.RecordBatch.from_pylist(list(part), arrow_schema)

    return ordered.mapInArrow(repaired, schema)


def repaired_messages(conversations: DataFrame) -> DataFrame:
    """The messages of all repaired conversations: ``conv_id``, ``position`` from 1, ``role`` and ``text``.

    Conversations that the repair leaves without messages have no rows.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text", "copy")
    messages = with_faults(conversations).withColumn("number", F.row_number().over(order))
    edits = repair_conversations(conversations).select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit")) \
        .where("edit <> ''")
    so_far = Window.partitionBy("conv_id").orderBy("at")
    edits = edits.withColumn("number", F.count_if(F.col("edit") != "I").over(so_far)) \
        .withColumn("position", F.count_if(F.col("edit") != "D").over(so_far)).where("edit <> 'D'")
    same = F.col("e.conv_id").eqNullSafe(F.col("m.conv_id")) & (F.col("e.number") == F.col("m.number")) & (F.col("edit") != "I")
    joined = edits.alias("e").join(messages.alias("m"), same, "left")
    # Written roles alternate from the first message, or from the second after a system message.
    kept = F.col("edit") == "K"
    system = F.count_if(kept & (F.col("position") == 1) & F.col("m.role").startswith("s")).over(Window.partitionBy("e.conv_id"))
    role = F.when(kept, F.col("m.role")).when((F.col("position") + system) % 2 == 1, "user").otherwise("assistant")
    return joined.select("e.conv_id", "position", role.alias("role"), F.coalesce("m.text", F.lit("")).alias("text"))

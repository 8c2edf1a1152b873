"""Conversation repair against a search over all edits, on messages made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from clicklens.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, cost string, fault string, copy int"
PATTERN = re.compile("(s?(ua)+)?")


def _all_repairs(messages, insertions):
    """(cost, edits, lines) of every possible repair with at most so many insertions."""
    if insertions:
        for role in ("user", "assistant"):
            for cost, audit, lines in _all_repairs(messages, insertions - 1):
                yield cost + 5, "I" + audit, ((role[0], f"{role}:"), *lines)
    if not messages:
        yield 0, "", ()
        return
    (_, role, text, fault), rest = messages[0], messages[1:]
    for cost, audit, lines in _all_repairs(rest, insertions):
        yield cost + 2, "D" + audit, lines
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            yield cost + extra, "K" + audit, ((role[:1], f"{role}:{text}"), *lines)
            for new in ("user", "assistant"):
                yield cost + extra + 1, "R" + audit, ((new[0], f"{new}:{text}"), *lines)


def test_repairs_are_the_cheapest_of_all():
    draw = random.Random(5)
    for _ in range(60):
        messages = [c.Message(t, draw.choice(["user", "user", "assistant", "system", "tool", ""]), f"{t}.",
                              draw.choice([None, None, None, "blank", "duplicate", "truncated"])) for t in range(draw.randrange(5))]
        cost, audit, lines = min(r for r in _all_repairs(messages, 2) if PATTERN.fullmatch("".join(i or "?" for i, _ in r[2])))
        text = "\n".join(line for _, line in lines)
        assert c.cheapest_repair(messages) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_long_conversations_keep_their_first_edits(monkeypatch):
    """The order of edits spelled out long before still decides between equal costs."""
    draw = random.Random(6)
    chats = [[c.Message(t, draw.choice(["user", "assistant", "assistant", "system"]), "x.", None) for t in range(60)]
             for _ in range(20)]
    whole = [c.cheapest_repair(chat) for chat in chats]
    monkeypatch.setattr(c, "SPELLED", 3)
    monkeypatch.setattr(c, "BELOW_COST", 3 * 3 + 8)
    assert [c.cheapest_repair(chat) for chat in chats] == whole
    many = [c.Message(t, ("user", "assistant")[t % 2], "yes.", None) for t in range(20_001)]
    assert c.cheapest_repair(many)[:2] == (2, "K" * 20_000 + "D")


@pytest.fixture(scope="module")
def chats(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
            (2, 5, "user", "One."), (2, 7, "user", "One."), (2, 8, "assistant", "Two. "), (2, 8, "assistant", "Two. "),
            (3, None, None, None), (3, None, "user", "Cut off"), (4, 3, "user", " \t\n"), (None, 1, "user", "Lost."),
            (None, 2, "assistant", "Found!"), (5, 0, "user", "Long. " * 50_000), (5, 1, "user", "Next."),
            (6, 1, "assistant", "b."), (6, 1, "assistant", "a.")]
    return spark.createDataFrame([(*row, "clash", "clash", 1) for row in rows], SCHEMA)


def test_faults_and_repairs(spark, chats):
    found = {r["conv_id"]: r.asDict() for r in c.repair_conversations(chats).collect()}
    facts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {k: tuple(r[f] for f in facts) for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 0, 2, 0, 2, 4, "KDKD"),
        3: (0, 1, 0, 1, 1, 4, "DD"),
        4: (0, 1, 0, 0, 0, 2, "D"),
        5: (0, 0, 0, 0, 1, 1, "KR"),
        6: (0, 0, 0, 0, 1, 1, "RK"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    # The repaired messages are those that the digests stand for.
    lines = {}
    for r in c.repaired_messages(chats).orderBy("position").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for conv_id, row in found.items():
        assert hashlib.sha256("\n".join(lines.get(conv_id, [])).encode()).hexdigest() == row["repaired_sha256"]
    assert lines[6] == ["user:a.", "assistant:b."]
    assert c.repair_conversations(chats.where("false")).count() == 0
    assert sorted(map(str, c.repair_conversations(chats.repartition(3)).collect())) == \
        sorted(map(str, c.repair_conversations(chats.coalesce(1)).collect()))

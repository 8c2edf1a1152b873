"""Removal of word passages that occur in an earlier document.

Level-wise doubling: windows of a few words are counted first, and only those that
repeat are extended to twice their length, until the wanted length is reached or
nothing repeats.  Texts are dealt into chunks of bounded size once, and only
window hashes travel between chunks.
"""

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of text in one chunk; a longer text is a chunk's only large one.
CHUNK_BYTES = 12_000_000
#: Tasks that the chunks are dealt to at most; beyond it a task takes several chunks, one after another.
MAX_TASKS = 50_000
#: Windows of the first level have at most this many words.
FIRST_WINDOW = 8
_LAST_ID = np.iinfo(np.int64).max
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: hash and check: two hashes of a window; low: the smallest doc_id that has it; several: more than one has it.
FOUND = "hash long, check int, low long, several boolean, chunk int"


def split_words(text: str | None) -> list[bytes]:
    """Words between spaces and the control characters from tab to carriage return."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def window_lengths(window: int) -> list[int]:
    """Lengths of the levels, each at most twice the one before; the last is ``window``."""
    lengths = [window]
    while lengths[0] > FIRST_WINDOW:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def window_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` word hashes."""
    n = max(0, len(words) - length + 1)
    total = np.full(n, seed, np.uint64)
    for k in range(length):
        total = (total ^ words[k:k + n]) * _FACTOR
        total ^= total >> np.uint64(32)
    return total


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class _Chunk:
    """The texts of one chunk as word hashes.

    ``known`` has what other chunks tell: windows that repeat, and which texts
    are whole copies of an earlier document.  Copies need no word hashes.
    """

    def __init__(self, texts: pd.DataFrame, known: pd.DataFrame):
        copies = known[known["copy"]]
        self.windows = known[~known["copy"]].sort_values("hash")
        copied = set(zip(copies["first"], copies["hash"]))
        self.ids = texts["doc_id"].to_numpy()
        self.words = [split_words(t) for t in texts["text"]]
        digest = xxhash.xxh3_64_intdigest
        self.copy = [key in copied for key in zip(self.ids, texts["digest"])]
        self.hashes = [np.array([] if copy else [digest(w) for w in own], np.uint64)
                       for own, copy in zip(self.words, self.copy)]

    def anchors(self, hashes: np.ndarray, length: int, target: int) -> np.ndarray:
        """For each window of ``target`` words, the least hash of the ``length``-word windows in it.

        Equal windows have equal anchors, so counting only anchors misses no repeat.
        """
        inner = window_hashes(hashes, length)
        span = target - length + 1
        return np.lib.stride_tricks.sliding_window_view(inner, span).min(1) if len(inner) >= span else inner[:0]

    def candidates(self, hashes: np.ndarray, lengths: list[int], level: int, repeated: np.ndarray) -> np.ndarray:
        """Which windows of this level consist of windows that repeated at the level before."""
        if level == 1:
            return _among(self.anchors(hashes, lengths[0], lengths[1]), repeated)
        before, now = lengths[level - 1], lengths[level]
        known = _among(window_hashes(hashes, before), repeated)
        n = max(0, len(hashes) - now + 1)
        return known[:n] & known[now - before:now - before + n]


def _summed(hashes: list[np.ndarray], checks: list[np.ndarray], ids: np.ndarray) -> pd.DataFrame:
    """One row for each distinct window of a chunk."""
    owner = np.repeat(ids, [len(h) for h in hashes])
    hashes, checks = np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.concatenate([*checks, np.zeros(0, np.uint64)])
    order = np.lexsort((owner, checks, hashes))
    hashes, checks, owner = hashes[order], checks[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first, len(hashes))[1:] - 1
    return pd.DataFrame({"hash": hashes[first].view(np.int64), "check": (checks[first] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                         "low": owner[first], "several": owner[first] != owner[last]})


def chunk_number(chunks: int) -> Column:
    """The chunk of a row by its doc_id and text, so that rows without a doc_id are spread too."""
    return F.pmod(F.xxhash64("doc_id", "digest"), F.lit(chunks)).cast("int")


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of each row of ``docs``.

    A word goes if a window of ``window`` words covers it whose words also start
    somewhere in a document with a smaller doc_id.  ``kept`` has the other words,
    joined by single spaces.  Null and empty texts have no words; rows without a
    doc_id count as the last ones, and rows with the same doc_id do not remove
    each other's words.
    """
    lengths = window_lengths(window)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = int(size // CHUNK_BYTES) + 1
    number = chunk_number(chunks)
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST_ID)).alias("doc_id"), F.col(text).alias("text")) \
        .withColumn("digest", F.xxhash64("text"))
    texts = rows.withColumn("chunk", number).repartition(min(chunks, MAX_TASKS), "chunk")
    copies = _whole_copies(rows).withColumn("chunk", number).select(
        "chunk", F.col("digest").alias("hash"), F.lit(0).alias("check"), F.col("doc_id").alias("first"),
        F.lit(True).alias("copy"))

    def first_level(key: tuple, rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        chunk = _Chunk(rows, known)
        found = [np.unique(chunk.anchors(h, lengths[0], lengths[1])) if len(lengths) > 1
                 else window_hashes(h, lengths[0]) for h in chunk.hashes]
        checks = [np.zeros_like(f) if len(lengths) > 1 else window_hashes(h, lengths[0], 1)
                  for f, h in zip(found, chunk.hashes)]
        return _summed(found, checks, chunk.ids).assign(chunk=key[0])

    def next_level(level: int):
        def extend(key: tuple, rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
            chunk = _Chunk(rows, known)
            repeated = chunk.windows["hash"].to_numpy(np.int64).view(np.uint64)
            repeated, hashes, checks = np.unique(repeated), [], []
            for own in chunk.hashes:
                chosen = chunk.candidates(own, lengths, level, repeated)
                hashes.append(window_hashes(own, lengths[level])[chosen])
                checks.append(window_hashes(own, lengths[level], 1)[chosen])
            return _summed(hashes, checks, chunk.ids).assign(chunk=key[0])
        return extend

    def remove(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        chunk = _Chunk(rows, known)
        repeated = chunk.windows["hash"].to_numpy(np.int64)
        check, first = chunk.windows["check"].to_numpy(np.int32), chunk.windows["first"].to_numpy(np.int64)
        removed, kept = [], []
        for own_id, words, hashes, copy in zip(chunk.ids, chunk.words, chunk.hashes, chunk.copy):
            gone = np.zeros(len(words) + 1, np.int64)
            own = window_hashes(hashes, window).view(np.int64)
            if copy and len(words) >= window:
                gone[0] = 1
            elif len(own) and len(repeated):
                at = np.minimum(np.searchsorted(repeated, own), len(repeated) - 1)
                hit = np.flatnonzero((repeated[at] == own) & (first[at] < own_id))
                if len(hit):
                    second = (window_hashes(hashes, window, 1)[hit] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    hit = hit[second == check[at[hit]]]
                    np.add.at(gone, hit, 1)
                    np.add.at(gone, hit + window, -1)
            covered = gone[:-1].cumsum() > 0
            removed.append(int(covered.sum()))
            kept.append(b" ".join([w for w, c in zip(words, covered.tolist()) if not c]) if covered.any()
                        else b" ".join(words))
        return pd.DataFrame({"doc_id": chunk.ids, "n_words": [len(w) for w in chunk.words],
                             "n_removed": removed, "kept": [k.decode("utf-8", "replace") for k in kept]})

    def repeated(found: DataFrame, last: bool) -> DataFrame:
        """Back to each chunk its windows that repeat, with the first document that has them, and its copies.

        A window has one row for each chunk at most, however many documents share
        it.  At the last level a chunk need not hear of windows of which it has only the first.
        """
        same = Window.partitionBy("hash", "check")
        shared = found.withColumns({"first": F.min("low").over(same), "rows": F.count(F.lit(1)).over(same),
                                    "any": F.max("several").over(same)}).where("rows > 1 or any")
        if last:
            shared = shared.where("several or low > first")
        return shared.select("chunk", "hash", "check", "first", F.lit(False).alias("copy")).union(copies)

    def on_chunks(known: DataFrame, function, schema: str) -> DataFrame:
        return texts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(function, schema)

    found = on_chunks(copies, first_level, FOUND)
    for level in range(1, len(lengths)):
        found = on_chunks(repeated(found, False), next_level(level), FOUND)
    cleaned = on_chunks(repeated(found, True), remove, "doc_id long, n_words long, n_removed long, kept string")
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") != _LAST_ID, F.col("doc_id")))


def _whole_copies(rows: DataFrame) -> DataFrame:
    """(doc_id, digest) of the rows whose whole text also stands in a document with a smaller doc_id."""
    marked = rows.select("doc_id", "digest", F.xxhash64(F.lit(1), "text").alias("second"), F.octet_length("text").alias("size"))
    first = marked.groupBy("digest", "second", "size").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    return marked.join(first.where("n > 1"), ["digest", "second", "size"]).where("doc_id > first") \
        .select("doc_id", "digest")

"""Search for benchmark passages in documents with an Aho-Corasick automaton.

Texts are normalised to words of lower-case letters and digits.  Every distinct
benchmark word becomes one symbol, every run of ``window`` words of an item a
pattern over these symbols, and one automaton finds all patterns in one pass over
a document's words.  Hit words are mapped back to their places in the original.
"""

import re

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
#: Each byte of UTF-8 text as part of a lower-case word, or as a space.
_TABLE = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else c + 32 if 0x41 <= c <= 0x5A else 32
               for c in range(256))
#: Symbols are code points from here on, above the surrogates; the rest is for words of no item.
_FIRST_SYMBOL = 0xE000
#: Benchmark characters in one automaton; a larger benchmark takes several, one after another.
MAX_CHARS = 4_000_000
RESULT = ("n_words long, n_hit long, item_ids array<string>, "
          "spans array<struct<start: int, end: int>>")


def normalised_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()


class PassageIndex:
    """The automaton over the windows of (item_id, text) pairs."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.symbols: dict[bytes, str] = {}
        self.automaton = ahocorasick.Automaton()
        owners: dict[str, set[str]] = {}
        for item_id, text in items:
            words = normalised_words(text)
            line = "".join(self.symbols.setdefault(w, chr(_FIRST_SYMBOL + len(self.symbols))) for w in words)
            for start in range(max(1, len(line) - window + 1) if line else 0):
                owners.setdefault(line[start:start + window], set()).add(item_id)
        for passage, ids in owners.items():
            self.automaton.add_word(passage, (len(passage), ids))
        self.empty = not owners
        if not self.empty:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a benchmark passage, and the items of these passages."""
        hit, ids = np.zeros(len(words), bool), set()
        if not self.empty:
            get = self.symbols.get
            for end, (length, owners) in self.automaton.iter("".join([get(w, " ") for w in words])):
                hit[end + 1 - length:end + 1] = True
                ids |= owners
        return hit, ids


def _parts(benchmark: DataFrame, item_id: str, text: str) -> list[list[tuple[str, str]]]:
    """The benchmark in parts of at most MAX_CHARS characters, longer items alone."""
    parts, size = [[]], 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).where(F.col(text).isNotNull())
    for row in rows.toLocalIterator():
        if parts[-1] and size + len(row[1]) > MAX_CHARS:
            parts.append([])
            size = 0
        parts[-1].append((row[0], row[1]))
        size += len(row[1])
    return parts


def benchmark_hits(benchmark: DataFrame, text: Column | str, window: int = 10, item_id: str = "item_id",
                   item_text: str = "text") -> Column:
    """Struct of n_words, n_hit, item_ids and original character spans for each text.

    An item shorter than the window is one passage; an item without words is
    none.  A null or empty text has no words and no hits.  Items without an id
    hit words but are not listed.
    """
    spark = benchmark.sparkSession
    parts = [spark.sparkContext.broadcast(part) for part in _parts(benchmark, item_id, item_text)]
    built: dict[int, PassageIndex] = {}

    @F.pandas_udf(RESULT)
    def search(texts: pd.Series) -> pd.DataFrame:
        n_words, hits, ids = [0] * len(texts), [np.zeros(0, bool)] * len(texts), [set() for _ in texts]
        for k, part in enumerate(parts):
            if k not in built:
                built.clear()  # one automaton at a time in memory
                built[k] = PassageIndex(part.value, window)
            for i, text in enumerate(texts):
                words = normalised_words(text)
                n_words[i] = len(words)
                hit, found = built[k].find(words)
                hits[i] = hit | hits[i] if k else hit
                ids[i] |= found
        return pd.DataFrame({
            "n_words": n_words,
            "n_hit": [int(h.sum()) for h in hits],
            "item_ids": [sorted(i for i in own if i is not None) for own in ids],
            "spans": [_original_spans(t, h) for t, h in zip(texts, hits)],
        })

    return search(text)


def _original_spans(text: str | None, hit: np.ndarray) -> list[dict[str, int]]:
    """Start and end in the original text of each run of hit words."""
    if not hit.any():
        return []
    places = np.array([m.span() for m in WORD.finditer(text)])
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    return [{"start": int(places[a][0]), "end": int(places[b - 1][1])} for a, b in edges.reshape(-1, 2)]

"""Byte-pair encoding and decoding with an index of pair occurrences.

All new words of a batch are encoded together: an index maps each pair of
neighbouring symbols to all its places in the batch, the pairs are merged in
ascending order of rank, and each merge updates only the lists it affects.
"""

import heapq
import json
import re
import unicodedata
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: White space of the tokenizer's patterns; Python's own also has the four separators \x1c to \x1f.
SPACE = regex.compile(r"\p{White_Space}+")
SEPARATOR = re.compile("[\x1c-\x1f]")
ENCODED = "n_tokens long, ids binary, decoded string"
#: Words remembered by a task before it starts anew.
MAX_WORDS = 400_000


def _byte_letters() -> list[str]:
    """The printable stand-in of each byte: itself, or the next free code point from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBPE:
    """A lower-casing word tokenizer: byte-level symbols, with a mark at the end of each word."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        model = data["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(re.escape(t) for t in sorted(self.special, key=len)[::-1]) + ")")
        pattern = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        keys = np.array([self.vocab[a] << 32 | self.vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([self.vocab[a + b] for a, b in pairs], np.int32)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.left, self.right = (keys >> 32).astype(np.int32), (keys & 0xFFFFFFFF).astype(np.int32)
        letters = _byte_letters()
        self.inner = np.array([self.vocab[c] for c in letters], np.int32)
        self.last = np.array([self.vocab[c + self.suffix] for c in letters], np.int32)
        # A space before a special token tells it from a word that only looks like one.
        self.marked = {" " + t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        self.known: dict[str, bytes] = dict(self.marked)

    @cached_property
    def tokens(self) -> dict[int, str]:
        return {i: t for t, i in (self.vocab | self.special).items()}

    def _ranks(self, symbols: np.ndarray, at: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the places whose pair can be merged: the places and the ranks."""
        at = at[after[at] >= 0]
        keys = symbols[at].astype(np.int64) << 32 | symbols[after[at]]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[found] == keys
        return at[known], self.order[found[known]]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        data = [p.encode("utf-8", "surrogatepass") for p in pieces]
        ends = np.cumsum([len(d) for d in data])
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[raw]
        symbols[ends - 1] = self.last[raw[ends - 1]]
        after, before = np.arange(1, len(raw) + 1), np.arange(-1, len(raw) - 1)
        after[ends - 1] = -1
        before[np.concatenate(([0], ends[:-1]))] = -1
        alive = np.ones(len(raw), bool)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            at, ranks = self._ranks(symbols, places, after)
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                rank = int(ranks[start])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(at[start:end])

        add(np.arange(len(raw)))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            left, right = self.left[rank], self.right[rank]
            at = at[alive[at] & (symbols[at] == left) & (after[at] >= 0)]
            at = at[symbols[after[at]] == right]
            if left == right and len(at) > 1:  # of overlapping places, the first, third, ... merge
                chained = np.concatenate(([False], after[at[:-1]] == at[1:]))
                run = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], alive[gone] = self.merged[rank], False
            after[at] = follow = after[gone]
            before[follow[follow >= 0]] = at[follow >= 0]
            earlier = before[at]
            add(np.unique(np.concatenate((earlier[earlier >= 0], at))))
        kept = np.concatenate(([0], np.cumsum(alive)))[np.concatenate(([0], ends))] * 4
        ids = symbols[alive].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(kept[:-1].tolist(), kept[1:].tolist())]

    def _learn(self, words: set[str]) -> None:
        """Encode words not met before and remember them."""
        split = {w: [w] if w.isalpha() else self.pieces.findall(w) for w in words}
        pieces = sorted({p for found in split.values() for p in found})
        ids = dict(zip(pieces, self.encode_pieces(pieces))) if pieces else {}
        self.known.update((w, ids[found[0]] if len(found) == 1 else b"".join([ids[p] for p in found]))
                          for w, found in split.items())

    def _words(self, text: str | None) -> list[str]:
        """The normalised text cut at white space and around special tokens, which get a space in front."""
        text = text or ""
        parts = self.split_special.split(text) if any(t in text for t in self.special) else [text]
        words = []
        for part in parts:
            if part in self.special:
                words.append(" " + part)
                continue
            # Lower-casing goes letter by letter, so a final sigma stays an ordinary one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            words += [w for w in SPACE.split(part) if w] if SEPARATOR.search(part) else part.split()
        return words

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for a null or empty one.

        Texts are cut into words twice, so that only distinct words stay in memory.
        """
        out: list[np.ndarray] = []
        while len(out) < len(texts):  # as many texts at a time as their words can be remembered
            words, end = set(), len(out)
            while end < len(texts) and len(words) < MAX_WORDS // 2:
                words.update(self._words(texts[end]))
                end += 1
            if missing := words - self.known.keys():
                if len(self.known) + len(missing) > MAX_WORDS:
                    self.known = dict(self.marked)
                    missing = words - self.marked.keys()
                self._learn(missing)
            out += [np.frombuffer(b"".join(map(self.known.__getitem__, self._words(t))), "<u4")
                    for t in texts[len(out):end]]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, separated by spaces, as the tokenizer has no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_and_decode(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Struct of the number of tokens of each text, their ids and the text decoded from them.

    The ids are stored as little-endian unsigned 32-bit integers, four bytes each.

    The tokenizer's definition is bounded by its vocabulary and sent to each executor once.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    loaded: list[WordBPE] = []

    @F.pandas_udf(ENCODED)
    def encode(texts: pd.Series) -> pd.DataFrame:
        if not loaded:
            loaded.append(WordBPE(shared.value))
        ids = loaded[0].encode_batch(list(texts))
        return pd.DataFrame({"n_tokens": [len(i) for i in ids], "ids": [i.tobytes() for i in ids],
                             "decoded": [loaded[0].decode(i) for i in ids]})

    return encode(text)

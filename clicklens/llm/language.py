"""Language identification with error-correcting output codes.

Every language gets a codeword of +1/-1 bits.  One binary character n-gram
classifier per bit tells the languages with +1 from those with -1; a text's
margins are compared with all codewords under a weighted logistic loss, and the
codeword with the least loss names the language.  Two codewords with nearly the
same loss make the text ambiguous.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
MAX_ORDER = 3
BUCKET_BITS = 15
_MIXER, _BOUNDARY, _KEEP = np.uint32(0x9E3779B1), np.zeros(1, np.uint32), np.ones(1, bool)
PREDICTION = "lang string, score double, ambiguous boolean"


@cache
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if letter.isalpha():
            table[point] = ord(letter.lower()[0])
    return table


def gram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the letter n-grams of a text; None where it has no letter.

    Everything between letters counts as one word boundary.
    """
    letters = _folded()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not letters.any():
        return None
    letters = np.concatenate((_BOUNDARY, letters, _BOUNDARY))
    letters = letters[np.concatenate((_KEEP, (letters[1:] | letters[:-1]) != 0))]
    rolled, grams = np.zeros(len(letters) + 1, np.uint32), []
    for order in range(min(MAX_ORDER, len(letters))):
        rolled = (rolled[:-1] ^ letters[order:]) * _MIXER
        rolled ^= rolled >> np.uint32(15)
        grams.append(rolled >> np.uint32(32 - BUCKET_BITS))
    counts = np.bincount(np.concatenate(grams), minlength=1 << BUCKET_BITS)
    return counts


def codewords(n_languages: int, seed: int = 7) -> np.ndarray:
    """A +1/-1 matrix with one row per language and no constant or repeated column.

    Up to seven languages take every possible split of the languages; more take
    64 random splits, drawn until all rows differ in at least a quarter of them.
    """
    if n_languages == 1:
        return np.ones((1, 1))
    if n_languages <= 7:
        splits = np.arange(1, 1 << (n_languages - 1))
        return np.where((splits[None, :] >> np.arange(n_languages)[:, None]) & 1, 1.0, -1.0)
    rng = np.random.default_rng(seed)
    while True:
        code = rng.choice([-1.0, 1.0], size=(n_languages, 64))
        agree = (code @ code.T - 64 * np.eye(n_languages)).max()
        if agree <= 32 and (np.abs(code.sum(0)) < n_languages).all():
            return code


@dataclass
class LanguageModel:
    """Fitted bit classifiers: ``weights`` is (buckets, bits), ``code`` (languages, bits)."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weight: np.ndarray
    min_gap: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, True
        margins = counts @ self.weights / np.sqrt(counts.sum())
        loss = np.logaddexp(0, -self.code * margins) @ self.bit_weight
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        best = int(loss.argmin())
        gap = np.partition(loss, 1)[1] - loss[best] if len(loss) > 1 else np.inf
        return self.languages[best], float(chance[best]), bool(gap < self.min_gap)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  min_gap: float = 0.02) -> LanguageModel:
    """Learn the bit classifiers from the n-gram counts of all labelled rows.

    Rows without a language or without a letter teach nothing.  Each task adds
    up its own counts, so what is merged per task is bounded by languages times
    buckets, whatever the number and length of the texts.
    """
    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for body, name in zip(batch["text"], batch["lang"]):
                counts = gram_counts(body)
                if counts is not None:
                    total[name] = total[name] + counts if name in total else counts
        for name, counts in total.items():
            seen = counts.nonzero()[0]
            yield pd.DataFrame({"lang": name, "bucket": seen, "n": counts[seen].astype("int64")})

    rows = (labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
            .where("text is not null and lang is not null")
            .mapInPandas(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    code = codewords(len(languages)) if languages else np.ones((0, 1))
    share = np.zeros((len(languages), 1 << BUCKET_BITS))
    for k, name in enumerate(languages):
        own = rows[rows["lang"] == name]
        counts = np.full(1 << BUCKET_BITS, 0.5)
        counts[own["bucket"]] += own["n"]
        share[k] = counts / counts.sum()
    if len(languages) < 2:
        weights = np.ones((1 << BUCKET_BITS, code.shape[1]))
        return LanguageModel(languages, code, weights, np.ones(code.shape[1]), 0.0)
    ones, others = code > 0, code < 0
    plus = ones.T.astype(float) @ share / ones.sum(0)[:, None]
    minus = others.T.astype(float) @ share / others.sum(0)[:, None]
    weights = np.log(plus) - np.log(minus)
    # Bits whose two sides differ more are more reliable and count for more.
    apart = ((plus - minus) * weights).sum(1)
    return LanguageModel(languages, code, weights.T.copy(), apart / apart.sum(), min_gap)


def predict_language(model: LanguageModel, text: Column | str) -> Column:
    """Struct of lang, score in [0, 1] and ambiguous for each text.

    A null text or one without a letter is ``und`` with score 0 and ambiguous.
    """
    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return predict(text)

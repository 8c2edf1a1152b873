"""Two scoring models compared on the rows that both scored: their AUCs and how sure the difference is.

A row's share is the part of the other class that it beats: for a download the clicks
without one that score lower, for such a click the downloads that score higher, ties
counting half.  Rows are first counted per pair of scores, so what follows grows with
the number of different scores and no frequent score is a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators.roc import cumulative_counts
from clicklens.session import write_table

PAIR = ["version_a", "version_b"]


def score_pairs(scored: DataFrame, key: str = "click_seq") -> DataFrame:
    """(version_a, version_b, score_a, score_b, pos, neg) of rows scored by two versions, a's name sorting first.

    ``scored`` has one row per ``key`` and model_version.  A key gathers its versions only.
    """
    own = F.array_sort(F.collect_list(F.struct("model_version", "score")))
    versions = scored.groupBy(key).agg(own.alias("own"), F.max(F.col("label") == 1).alias("download")).where(F.size("own") > 1)
    first = versions.select("download", "own", F.posexplode("own").alias("at", "a"))
    both = first.select("download", "a", F.explode(F.slice("own", F.col("at") + 2, F.size("own"))).alias("b"))
    download = F.coalesce("download", F.lit(False))
    return both.groupBy(F.col("a.model_version").alias("version_a"), F.col("b.model_version").alias("version_b"),
                        F.col("a.score").alias("score_a"), F.col("b.score").alias("score_b")) \
        .agg(F.count_if(download).alias("pos"), F.count_if(~download).alias("neg"))


def _shares(pairs: DataFrame, side: str, totals: DataFrame) -> DataFrame:
    """Per pair and score of one side: what a download and what another click with this score beats."""
    score = f"score_{side}"
    rate = lambda twice, total: F.when(F.col(total) > 0, twice / (2 * F.col(total)))
    lower = 2 * (F.col("others") - F.col("cum_neg")) + F.col("neg")
    higher = 2 * (F.col("cum_pos") - F.col("pos")) + F.col("pos")
    return cumulative_counts(pairs, PAIR, score).join(totals, PAIR).select(
        *PAIR, score, rate(lower, "others").alias(f"pos_{side}"), rate(higher, "downloads").alias(f"neg_{side}"))


def compare(scored: DataFrame, work_dir: str, key: str = "click_seq") -> DataFrame:
    """One row per two versions with a row in common: AUCs and the standard error of their difference.

    AUCs are null without downloads or without other rows, the error with fewer than two of either.
    """
    pairs = write_table(score_pairs(scored, key), f"{work_dir}/score_pairs")
    totals = pairs.groupBy(*PAIR).agg(F.sum("pos").alias("downloads"), F.sum("neg").alias("others"))
    joined = pairs
    for side in ("a", "b"):
        own = write_table(pairs.groupBy(*PAIR, f"score_{side}").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")),
                          f"{work_dir}/scores_{side}")
        joined = joined.join(_shares(own, side, totals), [*PAIR, f"score_{side}"])
    joined = write_table(joined, f"{work_dir}/shares")
    mean = lambda side: (F.sum(F.col("pos") * F.col(f"pos_{side}")) / F.sum("pos")).alias(f"auc_{side}")
    known = joined.groupBy(*PAIR).agg(F.sum("pos").alias("downloads"), F.sum("neg").alias("others"))
    aucs = joined.where("pos > 0").groupBy(*PAIR).agg(mean("a"), mean("b"))
    summary = known.join(aucs, PAIR, "left")

    def variance(kind: str, total: str) -> Column:
        apart = F.col(f"{kind}_b") - F.col(f"{kind}_a") - (F.col("auc_b") - F.col("auc_a"))
        return F.sum(F.col(kind) * apart * apart) / (F.col(total) - 1) / F.col(total)

    enough = (F.col("downloads") > 1) & (F.col("others") > 1)
    measures = ["downloads", "others", "auc_a", "auc_b"]
    errors = joined.join(summary.where(enough), PAIR).groupBy(*PAIR, "downloads", "others") \
        .agg(F.sqrt(variance("pos", "downloads") + variance("neg", "others")).alias("std_error")).drop("downloads", "others")
    return summary.join(errors, PAIR, "left").select(*PAIR, *measures, "std_error")

"""Stratified, unshuffled cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.ranking import running_count


def fold_of(position, size, k: int):
    """Fold of the 0-based ``position`` among ``size`` rows cut into k runs.

    The first size mod k runs hold floor(size/k) + 1 rows, the others floor(size/k).
    """
    q = F.floor(size / F.lit(k))
    m = size - q * F.lit(k)
    big = m * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1))).otherwise(
        m + F.floor((position - big) / q)).cast("int")


def stratified_folds(df: DataFrame, k: int, label: str, order_col: str) -> DataFrame:
    """(order_col, label, fold): each label's rows in ``order_col`` order cut into k runs.

    Positions come from ``running_count`` (bucketed, so a label holding 96% of
    the rows is still numbered in many tasks); per-label sizes are a table with
    one row per label value.
    """
    numbered = running_count(df.select(order_col, label), [label], order_col, "_pos")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    return (numbered.join(F.broadcast(sizes), label)
            .select(order_col, label, fold_of(F.col("_pos"), F.col("_n"), k).alias("fold")))

"""Isotonic calibration: the non-decreasing function of a score that is closest to the labels.

Neighbouring scores whose label rates fall are pooled until the rates only rise (pool
adjacent violators).  Pooling can be done in any order, so scores are first
pooled within sorted ranges, one task each, and then the few blocks that remain.
Rates are compared as whole numbers, so no result depends on rounding or on the ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pooled(counts: Iterable[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(members, scored, positives) of the blocks into which neighbours with falling rates merge."""
    blocks: list[tuple[int, int, int]] = []
    for scored, positives in counts:
        members = 1
        while blocks and blocks[-1][2] * scored >= positives * blocks[-1][1]:
            earlier = blocks.pop()
            members, scored, positives = members + earlier[0], scored + earlier[1], positives + earlier[2]
        blocks.append((members, scored, positives))
    return blocks


def _with_blocks(rows: pd.DataFrame) -> tuple[pd.Series, list[tuple[int, int, int]]]:
    """The number of each row's block, and the blocks."""
    blocks = pooled(zip(rows["scored"].tolist(), rows["positives"].tolist()))
    numbers = [number for number, (members, _, _) in enumerate(blocks) for _ in range(members)]
    return pd.Series(numbers, index=rows.index, dtype="int64"), blocks


def calibrate(scored: DataFrame, folder: str, group: str = "model_version", score: str = "score",
              label: str = "label") -> DataFrame:
    """(group, score, scored, positives, calibrated) for each distinct score of each group.

    ``folder`` takes the scores with their first blocks, so that both steps see the same ranges.
    Rows without a score are left out; any label but 1 counts as 0.
    """
    spark = scored.sparkSession
    counts = scored.where(F.col(score).isNotNull()).groupBy(F.col(group).alias("group"), F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(F.coalesce(F.col(label) == 1, F.lit(False))).alias("positives"))

    def within_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted; a batch is a range of its own.
        for number, batch in enumerate(batches):
            for _, rows in batch.groupby("group", dropna=False, sort=False):
                yield rows.assign(block=_with_blocks(rows)[0], batch=number)

    schema = "group string, score double, scored long, positives long, part int, block long, batch long"
    counts.repartitionByRange("group", "score").sortWithinPartitions("group", "score") \
        .withColumn("part", F.spark_partition_id()).mapInPandas(within_ranges, schema).write.parquet(folder)
    ranged = spark.read.parquet(folder)
    place = ["part", "batch", "block"]
    blocks = ranged.groupBy("group", *place).agg(F.sum("scored").alias("scored"), F.sum("positives").alias("positives"))

    def over_blocks(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(place)
        number, merged = _with_blocks(rows)
        return rows.assign(calibrated=[merged[n][2] / merged[n][1] for n in number])[["group", *place, "calibrated"]]

    # Rising rates of whole counts are few: n rows make at most about n^(2/3) blocks.
    values = blocks.groupBy("group").applyInPandas(over_blocks, "group string, part int, batch long, block long, calibrated double")
    same = F.col("r.group").eqNullSafe(F.col("v.group"))
    for column in place:
        same = same & (F.col(f"r.{column}") == F.col(f"v.{column}"))
    return ranged.alias("r").join(values.alias("v"), same).select(
        F.col("r.group").alias(group), F.col("r.score").alias(score), "scored", "positives", "calibrated")

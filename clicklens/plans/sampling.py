"""Samples, cross-validation folds and categorical levels of the labelled clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.folds import stratified_folds as assign_folds
from clicklens.operators.levels import categorical_levels as level_table
from clicklens.plans.common import load_clicks
from clicklens.session import new_output_dir, write_table

#: Random keys are counted in 2 to this power buckets.
SAMPLE_BITS = 16
TRAIN_END = "2026-05-07 00:00:00"


def sample_click_log(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = 7,
                     output_dir: str | None = None) -> DataFrame:
    """A uniform sample of ``n`` distinct clicks without replacement, written as a table.

    Each click gets a seeded hash of its click_seq as a random key and the n
    smallest keys are kept, the same for the same seed and table.  Keys are first
    counted by their leading bits, so only about n clicks are ever sorted.
    """
    clicks = load_clicks(spark, data_dir).withColumn("_key", F.xxhash64(F.lit(seed), F.col("click_seq")))
    bucket = F.shiftright("_key", 64 - SAMPLE_BITS)
    counts = sorted(clicks.groupBy(bucket.alias("bucket")).count().collect())
    last, rows = None, 0
    for last, count in counts:
        rows += count
        if rows >= n:
            break
    near = clicks.where(bucket <= last) if counts else clicks
    sample = near.orderBy("_key", "click_seq").limit(n).drop("_key")
    path = output_dir or new_output_dir(spark, "click_sample")
    return write_table(sample, path)


STRATIFIED_FOLDS_SQL = """WITH c AS (SELECT DISTINCT click_seq, is_attributed FROM click_log),
r AS (SELECT click_seq, is_attributed, row_number() OVER (PARTITION BY is_attributed ORDER BY click_seq) - 1 AS r,
             count(*) OVER (PARTITION BY is_attributed) AS n FROM c),
q AS (SELECT *, n // 5 AS q, n % 5 AS m FROM r)
SELECT click_seq, is_attributed, CAST(CASE WHEN r < m * (q + 1) THEN r // (q + 1)
                                           ELSE m + (r - m * (q + 1)) // q END AS INTEGER) AS fold
FROM q"""


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Fold 0..k-1 of every click, stratified by label, in file order, unshuffled."""
    return assign_folds(load_clicks(spark, data_dir), k, "is_attributed", "click_seq")


CATEGORICAL_LEVELS_SQL = """WITH c AS (SELECT DISTINCT * FROM click_log WHERE click_time < TIMESTAMP '2026-05-07 00:00:00'),
u AS (SELECT 'app' AS column, CAST(app AS BIGINT) AS value FROM c UNION ALL
      SELECT 'device', device FROM c UNION ALL SELECT 'os', os FROM c UNION ALL
      SELECT 'channel', channel FROM c UNION ALL SELECT 'hour', hour(click_time) FROM c UNION ALL
      SELECT 'day', day(click_time) FROM c)
SELECT "column", value, count(*) AS click_count,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, value) AS INTEGER) AS rank
FROM u WHERE value IS NOT NULL GROUP BY "column", value"""


def categorical_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of the six categorical model inputs in the training clicks, by frequency."""
    clicks = load_clicks(spark, data_dir, F.col("click_time") < F.lit(TRAIN_END).cast("timestamp_ntz"))
    return level_table(clicks)

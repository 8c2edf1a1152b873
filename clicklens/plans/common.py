"""Shared loading steps for the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from clicklens.operators.clicks import distinct_clicks
from clicklens.sources.tables import read_table


def load_clicks(spark: SparkSession, data_dir: str, condition: Column | None = None) -> DataFrame:
    """The labelled click log with repeated deliveries of a click removed.

    ``condition`` keeps only matching rows.  Copies of a click are identical,
    so filtering before the deduplication gives the same clicks, and the
    filter reaches the Parquet scan and shrinks the deduplication shuffle.
    """
    log = read_table(spark, data_dir, "click_log")
    if condition is not None:
        log = log.where(condition)
    return distinct_clicks(log)

"""Cheap approximate versions of the cardinality, delay and activity reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import sketches
from clicklens.plans.common import load_clicks
from clicklens.session import new_output_dir
from clicklens.sources.tables import CODE_COLUMNS, read_table


def approx_distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of each code column (about 1% deviation)."""
    return sketches.approx_distinct(read_table(spark, data_dir, "click_log"), CODE_COLUMNS, rsd=0.01)


def approx_delay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and extremes of the click-to-download delay in one pass."""
    return sketches.approx_delay_quartiles(load_clicks(spark, data_dir))


def approx_ip_distinct_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct apps per ip, in bounded memory per ip."""
    log = read_table(spark, data_dir, "click_log")
    return sketches.approx_distinct_per_key(log, "ip", "app", "apps")


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ip with at least 1% of all clicks, with approximate counts."""
    return sketches.heavy_hitters(load_clicks(spark, data_dir), "ip", share=0.01)


#: The whole log, one night, and the last day.
PERIODS = [(datetime(2026, 5, 4), datetime(2026, 5, 8)), (datetime(2026, 5, 5, 18), datetime(2026, 5, 6, 6)),
           (datetime(2026, 5, 7), datetime(2026, 5, 8))]


def app_users_any_period(spark: SparkSession, data_dir: str, periods: list[tuple[datetime, datetime]] = PERIODS,
                         summary_dir: str | None = None) -> DataFrame:
    """Distinct users per app in any spans of whole hours, answered from stored hourly summaries.

    Appends the summaries of the log to ``summary_dir``; those of further days can be
    appended later, and periods then cover both.
    """
    folder = summary_dir or new_output_dir(spark, "hourly_users")
    sketches.hourly_users(read_table(spark, data_dir, "click_log")).write.mode("append").parquet(folder)
    return sketches.users_in_periods(spark.read.parquet(folder), periods)

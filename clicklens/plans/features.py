"""Feature jobs: the base model inputs and the sixteen group features per click.

The SQL constants state each feature over a view ``click_log`` (or
``test_clicks``) as a grouped aggregate joined back to the clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.features import (BASE_INPUTS, FEATURE_NAMES, GROUP_FEATURES, NARROW_BITS,
                                          add_group_features, narrow_counts, with_time_parts)
from clicklens.operators.ip_features import with_group_features
from clicklens.plans.common import load_clicks
from clicklens.session import new_output_dir, write_table
from clicklens.sources.tables import read_table

_TIMED = """WITH c AS (SELECT DISTINCT * FROM {table}),
t AS (SELECT *, CAST(hour(click_time) AS INTEGER) AS hour, CAST(day(click_time) AS INTEGER) AS day,
             CAST(minute(click_time) AS INTEGER) AS minute FROM c)
"""


def _feature_sql(name: str, table: str = "click_log", key: str = "click_seq") -> str:
    kind, keys, col = GROUP_FEATURES[name]
    on = " AND ".join(f"t.{k} = g.{k}" for k in keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    if kind == "seq":
        return _TIMED.format(table=table) + f"""SELECT {key},
  CASE WHEN {not_null} THEN row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {key}) - 1 END AS {name}
FROM t"""
    if kind == "nunique":
        agg = f"count(DISTINCT {col})"
    elif kind == "count":
        agg = "count(*)"
    elif kind == "mean":
        agg = f"avg({col})"
    else:
        agg = (f"CASE WHEN count({col}) >= 2 THEN (count({col}) * sum({col} * {col}) - sum({col}) * sum({col}))"
               f" / (count({col}) * (count({col}) - 1)) END")
    return _TIMED.format(table=table) + f"""SELECT t.{key}, g.v AS {name}
FROM t LEFT JOIN (SELECT {', '.join(keys)}, {agg} AS v FROM t WHERE {not_null} GROUP BY {', '.join(keys)}) g
  ON {on}"""


FEATURE_SQL = {name: _feature_sql(name) for name in FEATURE_NAMES}


def group_feature(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One group feature per distinct click: (click_seq, feature)."""
    clicks = with_time_parts(load_clicks(spark, data_dir))
    return add_group_features(clicks, [name]).select("click_seq", name)


def ip_nuniq_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct channels an ip clicked through over the whole log."""
    return group_feature(spark, data_dir, "ip_nuniq_channel")


def ip_day_nuniq_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hours an ip was active on each day of the month."""
    return group_feature(spark, data_dir, "ip_day_nuniq_hour")


def ip_nuniq_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct apps an ip clicked on."""
    return group_feature(spark, data_dir, "ip_nuniq_app")


def ip_app_nuniq_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct operating systems that clicked the same app from an ip."""
    return group_feature(spark, data_dir, "ip_app_nuniq_os")


def ip_nuniq_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct device types an ip used."""
    return group_feature(spark, data_dir, "ip_nuniq_device")


def app_nuniq_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct channels that carried an app; the only feature not keyed by ip."""
    return group_feature(spark, data_dir, "app_nuniq_channel")


def ip_device_os_nuniq_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct apps clicked from one ip, device and os (a proxy for one user)."""
    return group_feature(spark, data_dir, "ip_device_os_nuniq_app")


def ip_day_hour_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of an ip in the same hour of the same day of the month."""
    return group_feature(spark, data_dir, "ip_day_hour_count")


def ip_app_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of an ip on the same app."""
    return group_feature(spark, data_dir, "ip_app_count")


def ip_app_os_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of an ip on the same app and os."""
    return group_feature(spark, data_dir, "ip_app_os_count")


def ip_day_channel_var_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of click hours of an ip on one channel and day."""
    return group_feature(spark, data_dir, "ip_day_channel_var_hour")


def ip_app_os_var_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of click hours for an ip, app and os."""
    return group_feature(spark, data_dir, "ip_app_os_var_hour")


def ip_app_channel_var_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of the day of the month for an ip, app and channel."""
    return group_feature(spark, data_dir, "ip_app_channel_var_day")


def ip_app_channel_mean_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean click hour of an ip on the same app and channel."""
    return group_feature(spark, data_dir, "ip_app_channel_mean_hour")


def ip_device_os_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier clicks in file order from the same ip, device and os."""
    return group_feature(spark, data_dir, "ip_device_os_seq")


def ip_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier clicks in file order from the same ip."""
    return group_feature(spark, data_dir, "ip_seq")


BASE_FEATURE_TABLE_SQL = _TIMED.format(table="click_log") + """SELECT click_seq, ip, app, device, os, channel,
       hour, day, minute, is_attributed FROM t"""


def base_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight base model inputs per labelled click, with the label."""
    clicks = with_time_parts(load_clicks(spark, data_dir))
    return clicks.select("click_seq", *BASE_INPUTS, "is_attributed")


def timed_clicks(clicks: DataFrame, *columns: str) -> DataFrame:
    """Clicks with their time parts, written once to the shared folder; ``columns`` may name those to keep.

    All aggregates and the main pass read that table, each only its columns,
    instead of repeating the scan and the deduplication.
    """
    return write_table(with_time_parts(clicks).select(*columns or "*"), new_output_dir(clicks.sparkSession, "timed_clicks"))


def click_features(clicks: DataFrame, key: str, label: str | None, *also: str) -> DataFrame:
    """Base inputs plus all sixteen group features, ``key`` giving file order; ``also`` names columns to keep."""
    kept = ([label] if label else []) + list(also)
    feats = with_group_features(timed_clicks(clicks, key, *BASE_INPUTS, *kept), FEATURE_NAMES, order_col=key)
    return feats.select(key, *BASE_INPUTS, *FEATURE_NAMES, *kept)


def build_click_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the 24-feature training table (one row per click) and return it."""
    table = click_features(load_clicks(spark, data_dir), "click_seq", "is_attributed")
    path = output_dir or new_output_dir(spark, "click_features")
    return write_table(table, path)


def build_test_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the same 24 features for the unlabelled clicks, keyed by click_id."""
    table = click_features(read_table(spark, data_dir, "test_clicks"), "click_id", None)
    path = output_dir or new_output_dir(spark, "test_features")
    return write_table(table, path)


def _all_features_sql(table: str, key: str, label: str | None) -> str:
    base = _TIMED.format(table=table).strip()[len("WITH "):]
    sel = ", ".join([f"t.{key}"] + [f"t.{c}" for c in BASE_INPUTS]
                    + [f"f{i}.{n}" for i, n in enumerate(FEATURE_NAMES)] + ([f"t.{label}"] if label else []))
    joins = " ".join(f"JOIN f{i} USING ({key})" for i in range(len(FEATURE_NAMES)))
    # Each feature statement carries its own WITH, so each becomes a sub-select.
    subs = ", ".join(f"f{i} AS (SELECT * FROM ({_feature_sql(n, table, key)}))" for i, n in enumerate(FEATURE_NAMES))
    return f"WITH {base}, {subs} SELECT {sel} FROM t {joins}"


BUILD_CLICK_FEATURES_SQL = _all_features_sql("click_log", "click_seq", "is_attributed")
BUILD_TEST_FEATURES_SQL = _all_features_sql("test_clicks", "click_id", None)

NARROW_FEATURE_COUNTS_SQL = (
    "WITH f AS (" + BUILD_CLICK_FEATURES_SQL + ")\nSELECT click_seq, "
    + ", ".join(
        (f"CAST({n} % {2 ** b} AS INTEGER) AS {n}" if b < 32 else f"{n} % {2 ** b} AS {n}")
        for n, b in NARROW_BITS.items())
    + " FROM f")


def narrow_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count features as 8-, 16- or 32-bit unsigned values, wrapping on overflow."""
    # Only the columns that the counts need are written and exchanged.
    clicks = timed_clicks(load_clicks(spark, data_dir).select("click_seq", "ip", "app", "device", "os", "channel", "click_time"),
                          "click_seq", "ip", "app", "device", "os", "channel", "hour", "day")
    return narrow_counts(with_group_features(clicks, list(NARROW_BITS)))

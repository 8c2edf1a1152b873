"""Exploration of the labelled click log: profiles, conversion, time, delays.

Each function is one job over ``click_log`` in ``data_dir``.  The SQL
constants state the same results as plain SQL over a view named
``click_log``; the test suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import add_time_parts, delay_seconds, round_to_hour
from clicklens.operators import reports
from clicklens.operators.clicks import distinct_clicks
from clicklens.plans.common import load_clicks
from clicklens.session import new_output_dir, write_table
from clicklens.sources.tables import CODE_COLUMNS, read_table


def _has_delay():
    """Clicks with both times set: the ones with a click-to-download delay."""
    return F.col("attributed_time").isNotNull() & F.col("click_time").isNotNull()


# Distinct clicks: rows sharing a click_seq are identical copies.
_CLICKS = "WITH c AS (SELECT DISTINCT * FROM click_log)\n"


def _conversion_sql(key: str) -> str:
    return _CLICKS + f"""SELECT {key}, count(*) AS click_count, avg(is_attributed) AS prop_downloaded,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {key}) AS INTEGER) AS rank
FROM c WHERE {key} IS NOT NULL GROUP BY {key}"""


CONVERSION_BY_IP_SQL = _conversion_sql("ip")
CONVERSION_BY_APP_SQL = _conversion_sql("app")
CONVERSION_BY_OS_SQL = _conversion_sql("os")
CONVERSION_BY_DEVICE_SQL = _conversion_sql("device")
CONVERSION_BY_CHANNEL_SQL = _conversion_sql("channel")


def conversion_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and download rate per ip, busiest first."""
    return reports.conversion_by(load_clicks(spark, data_dir, F.col("ip").isNotNull()), "ip")


def conversion_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conversion_by(load_clicks(spark, data_dir, F.col("app").isNotNull()), "app")


def conversion_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conversion_by(load_clicks(spark, data_dir, F.col("os").isNotNull()), "os")


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conversion_by(load_clicks(spark, data_dir, F.col("device").isNotNull()), "device")


def conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conversion_by(load_clicks(spark, data_dir, F.col("channel").isNotNull()), "channel")


CHANNEL_APP_CONVERSION_SQL = _CLICKS + """SELECT channel, app, count(*) AS click_count, avg(is_attributed) AS prop_downloaded,
       CAST(row_number() OVER (ORDER BY count(*) DESC, channel, app) AS INTEGER) AS rank
FROM c WHERE channel IS NOT NULL AND app IS NOT NULL GROUP BY channel, app"""


def channel_app_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and download rate per publisher channel and app, busiest first: which traffic doesn't convert?"""
    return reports.conversion_by(load_clicks(spark, data_dir, F.col("channel").isNotNull() & F.col("app").isNotNull()), "channel", "app")


TOP_IPS_SQL = _CLICKS + """SELECT ip, count(*) AS click_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, ip) AS INTEGER) AS rank
FROM c WHERE ip IS NOT NULL GROUP BY ip ORDER BY rank LIMIT 10"""


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest ips: candidates for gateways or click farms."""
    return reports.top_by_clicks(load_clicks(spark, data_dir, F.col("ip").isNotNull()), "ip", 10)


CLICKS_BY_APP_SQL = _CLICKS + "SELECT app, count(*) AS click_count FROM c WHERE app IS NOT NULL GROUP BY app"
CLICKS_BY_IP_SQL = _CLICKS + "SELECT ip, count(*) AS click_count FROM c WHERE ip IS NOT NULL GROUP BY ip"


def clicks_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clicks_per_value(load_clicks(spark, data_dir, F.col("app").isNotNull()), "app")


def clicks_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clicks_per_value(load_clicks(spark, data_dir, F.col("ip").isNotNull()), "ip")


DOWNLOADS_BY_TIME_SQL = _CLICKS + """SELECT attributed_time, count(*) AS click_count
FROM c WHERE attributed_time IS NOT NULL GROUP BY attributed_time"""


def downloads_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    timed = load_clicks(spark, data_dir, F.col("attributed_time").isNotNull())
    return reports.clicks_per_value(timed, "attributed_time")


LABEL_COUNTS_SQL = _CLICKS + "SELECT is_attributed, count(*) AS click_count FROM c GROUP BY is_attributed"


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_counts(load_clicks(spark, data_dir))


LABEL_SHARE_SQL = _CLICKS + """, s AS (SELECT avg(CASE WHEN is_attributed = 1 THEN 1.0 ELSE 0.0 END) AS p FROM c)
SELECT p AS downloaded_share, 1 - p AS not_downloaded_share,
       round_even(p * 100, 2) AS downloaded_pct, round_even((1 - p) * 100, 2) AS not_downloaded_pct
FROM s"""


def label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_share(load_clicks(spark, data_dir))


_ROUND_HOUR_SQL = ("TIMESTAMP '1970-01-01 00:00:00' + to_hours(CAST(round_even("
                   "epoch(click_time) / 3600.0, 0) AS BIGINT))")

HOURLY_CLICKS_SQL = _CLICKS + f"""SELECT {_ROUND_HOUR_SQL} AS click_rnd, count(*) AS click_count
FROM c WHERE click_time IS NOT NULL GROUP BY 1"""

HOURLY_CONVERSION_SQL = _CLICKS + f"""SELECT {_ROUND_HOUR_SQL} AS click_rnd, avg(is_attributed) AS prop_downloaded
FROM c WHERE click_time IS NOT NULL GROUP BY 1"""

ROUND_CLICK_HOUR_SQL = _CLICKS + f"""SELECT click_seq,
       CASE WHEN click_time IS NOT NULL THEN {_ROUND_HOUR_SQL} END AS click_rnd FROM c"""


def hourly_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    timed = load_clicks(spark, data_dir, F.col("click_time").isNotNull())
    return reports.hourly(timed).select("click_rnd", "click_count")


def hourly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    timed = load_clicks(spark, data_dir, F.col("click_time").isNotNull())
    return reports.hourly(timed).select("click_rnd", "prop_downloaded")


def round_click_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clicks(spark, data_dir).select("click_seq", round_to_hour("click_time").alias("click_rnd"))


CLICK_TIME_PARTS_SQL = _CLICKS + """SELECT click_seq, CAST(hour(click_time) AS INTEGER) AS hour,
       CAST(day(click_time) AS INTEGER) AS day, CAST(minute(click_time) AS INTEGER) AS minute FROM c"""


def click_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_time_parts(load_clicks(spark, data_dir)).select("click_seq", "hour", "day", "minute")


ATTRIBUTION_DELAY_SQL = _CLICKS + """SELECT click_seq,
       CAST(epoch(attributed_time) - epoch(click_time) AS BIGINT) AS delay_seconds FROM c"""


def attribution_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clicks(spark, data_dir).select(
        "click_seq", delay_seconds("click_time", "attributed_time").alias("delay_seconds"))


_DELAYS = _CLICKS + """, d AS (SELECT *, CAST(epoch(attributed_time) - epoch(click_time) AS BIGINT) AS delay
           FROM c WHERE attributed_time IS NOT NULL AND click_time IS NOT NULL)
"""
_DELAY_MEASURES = """count(delay) AS count, avg(delay) AS mean,
       CASE WHEN count(delay) >= 2 THEN sqrt(CAST(CAST(count(delay) AS HUGEINT) * sum(CAST(delay AS HUGEINT) * delay)
            - sum(CAST(delay AS HUGEINT)) * sum(CAST(delay AS HUGEINT)) AS DOUBLE)
            / CAST(CAST(count(delay) AS HUGEINT) * (count(delay) - 1) AS DOUBLE)) END AS std,
       min(delay) AS min, quantile_cont(delay, 0.25) AS p25, quantile_cont(delay, 0.5) AS p50,
       quantile_cont(delay, 0.75) AS p75, max(delay) AS max"""

DESCRIBE_DELAY_SQL = _DELAYS + f"SELECT {_DELAY_MEASURES} FROM d"
DELAY_BY_APP_SQL = _DELAYS + f"SELECT app, {_DELAY_MEASURES} FROM d WHERE app IS NOT NULL GROUP BY app"


def describe_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the click-to-download delay in seconds."""
    return reports.delay_summary(load_clicks(spark, data_dir, _has_delay()))


def delay_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay summary per app: organic installs versus suspiciously fast ones."""
    return reports.delay_summary(load_clicks(spark, data_dir, _has_delay() & F.col("app").isNotNull()), by=["app"])


FIRST_ATTRIBUTED_SQL = _CLICKS + """SELECT *, CAST(epoch(attributed_time) - epoch(click_time) AS BIGINT) AS delay_seconds
FROM c WHERE is_attributed = 1 ORDER BY click_seq LIMIT 15"""

FIRST_CLICKS_SQL = _CLICKS + "SELECT * FROM c ORDER BY click_seq LIMIT 5"


def first_attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.first_attributed(load_clicks(spark, data_dir, F.col("is_attributed") == 1), 15)


def first_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.first_in_order(load_clicks(spark, data_dir), 5)


_LOG_COLUMNS = [("click_seq", "bigint"), ("ip", "bigint"), ("app", "int"), ("device", "int"),
                ("os", "int"), ("channel", "bigint"), ("click_time", "timestamp_ntz"),
                ("attributed_time", "timestamp_ntz"), ("is_attributed", "int")]

PROFILE_COLUMNS_SQL = _CLICKS + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column, '{t}' AS data_type, count({c}) AS non_null, "
    f"count(*) AS clicks FROM c" for i, (c, t) in enumerate(_LOG_COLUMNS))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types, the number of clicks and non-NULL values per column."""
    return reports.profile_columns(load_clicks(spark, data_dir))


DISTINCT_CODE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) "
    f"AS distinct_values FROM click_log" for c in CODE_COLUMNS)


def distinct_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cardinality of each code column; a missing value counts as one value."""
    log = read_table(spark, data_dir, "click_log")
    return reports.distinct_code_counts(log, CODE_COLUMNS)


_DESCRIBED = ["ip", "app", "device", "os", "channel", "click_time", "attributed_time", "is_attributed"]


def _describe_sql(source: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        is_time = c.endswith("_time")
        text = f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if is_time else f"CAST({c} AS VARCHAR)"
        first = f"min({c})" if is_time else "CAST(NULL AS TIMESTAMP)"
        last = f"max({c})" if is_time else "CAST(NULL AS TIMESTAMP)"
        parts.append(f"""SELECT '{c}' AS column, count({c}) AS count, count(DISTINCT {c}) AS unique,
  (SELECT {text} FROM {source} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT count(*) FROM {source} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS freq,
  {first} AS first, {last} AS last FROM {source}""")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_COLUMNS_SQL = _CLICKS + _describe_sql("c", _DESCRIBED)
DESCRIBE_ATTRIBUTED_SQL = (_CLICKS + ", a AS (SELECT * FROM c WHERE is_attributed = 1)\n"
                           + _describe_sql("a", ["attributed_time", "is_attributed"]))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every click-log column as nominal: count, unique, top, freq, first, last."""
    return reports.describe_nominal(load_clicks(spark, data_dir), _DESCRIBED)


def describe_attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe download time and label over downloaded clicks only."""
    downloads = load_clicks(spark, data_dir, F.col("is_attributed") == 1)
    return reports.describe_nominal(downloads, ["attributed_time", "is_attributed"])


APP_DAY_CONVERSION_SQL = _CLICKS + """SELECT app, CAST(click_time AS DATE) AS click_date, count(*) AS click_count,
       count(*) FILTER (WHERE is_attributed = 1) AS downloads,
       count(*) FILTER (WHERE is_attributed = 1) / count(*) AS prop_downloaded
FROM c WHERE app IS NOT NULL AND click_time IS NOT NULL GROUP BY 1, 2"""


def app_day_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, downloads and download rate per app and calendar day."""
    clicks = load_clicks(spark, data_dir, F.col("app").isNotNull() & F.col("click_time").isNotNull())
    downloads = F.sum(F.when(F.col("is_attributed") == 1, 1).otherwise(0)).cast("long")
    return (clicks.groupBy("app", F.to_date("click_time").alias("click_date"))
            .agg(F.count(F.lit(1)).alias("click_count"), downloads.alias("downloads"))
            .withColumn("prop_downloaded", F.col("downloads") / F.col("click_count")))


CONVERSION_BY_CLICK_HOUR_SQL = _CLICKS + """SELECT CAST(hour(click_time) AS INTEGER) AS click_hour,
       count(*) AS click_count, avg(is_attributed) AS prop_downloaded
FROM c WHERE click_time IS NOT NULL GROUP BY 1"""


def conversion_by_click_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and download rate per hour of the day, pooling all days."""
    clicks = load_clicks(spark, data_dir, F.col("click_time").isNotNull())
    return (clicks.groupBy(F.hour("click_time").alias("click_hour"))
            .agg(F.count(F.lit(1)).alias("click_count"), F.avg("is_attributed").alias("prop_downloaded")))


IP_ACTIVITY_PROFILE_SQL = _CLICKS + """SELECT ip, count(*) AS click_count,
       count(*) FILTER (WHERE is_attributed = 1) AS downloads,
       count(*) FILTER (WHERE is_attributed = 1) / count(*) AS prop_downloaded,
       count(DISTINCT app) AS apps, count(DISTINCT device) AS devices, count(DISTINCT os) AS oses,
       count(DISTINCT channel) AS channels, count(DISTINCT date_trunc('hour', click_time)) AS active_hours,
       min(click_time) AS first_click, max(click_time) AS last_click
FROM c WHERE ip IS NOT NULL GROUP BY ip"""


def ip_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fraud-screening profile per ip."""
    return reports.ip_activity_profile(load_clicks(spark, data_dir, F.col("ip").isNotNull()))


EXPLORE_CLICK_LOG_SQL = _CLICKS + "\nUNION ALL\n".join(
    f"""SELECT '{k}' AS dimension, CAST({k} AS BIGINT) AS value, count(*) AS click_count,
       avg(is_attributed) AS prop_downloaded,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {k}) AS INTEGER) AS rank
FROM c WHERE {k} IS NOT NULL GROUP BY {k}""" for k in CODE_COLUMNS)


def explore_click_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the whole exploration; write every report and return the stacked conversion reports.

    The log is deduplicated once and written next to the reports, so the
    fifteen reports scan a clean table instead of repeating the shuffle.
    """
    out = output_dir or new_output_dir(spark, "exploration")
    log = read_table(spark, data_dir, "click_log")
    clicks = write_table(distinct_clicks(log), f"{out}/clicks")
    downloads = clicks.where(F.col("is_attributed") == 1)
    side = {
        "profile_columns": reports.profile_columns(clicks),
        "distinct_code_counts": reports.distinct_code_counts(log, CODE_COLUMNS),
        "describe_columns": reports.describe_nominal(clicks, _DESCRIBED),
        "label_counts": reports.label_counts(clicks),
        "label_share": reports.label_share(clicks),
        "describe_attributed": reports.describe_nominal(downloads, ["attributed_time", "is_attributed"]),
        "clicks_by_app": reports.clicks_per_value(clicks, "app"),
        "clicks_by_ip": reports.clicks_per_value(clicks, "ip"),
        "downloads_by_time": reports.clicks_per_value(clicks, "attributed_time"),
        "top_ips": reports.top_by_clicks(clicks, "ip", 10),
        "hourly_clicks": reports.hourly(clicks).select("click_rnd", "click_count"),
        "hourly_conversion": reports.hourly(clicks).select("click_rnd", "prop_downloaded"),
        "describe_delay": reports.delay_summary(clicks),
        "first_attributed": reports.first_attributed(clicks, 15),
    }
    for name, report in side.items():
        report.write.parquet(f"{out}/{name}")
    stacked = None
    for key in CODE_COLUMNS:
        part = reports.conversion_by(clicks, key).select(
            F.lit(key).alias("dimension"), F.col(key).cast("long").alias("value"),
            "click_count", "prop_downloaded", "rank")
        stacked = part if stacked is None else stacked.unionByName(part)
    return write_table(stacked, f"{out}/conversion")


IP_BURST_WINDOWS_SQL = _CLICKS + """, w AS (
  SELECT ip, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(epoch(click_time) / 600) * 600 AS BIGINT))
         AS window_start, count(*) AS n
  FROM c WHERE ip IS NOT NULL AND click_time IS NOT NULL GROUP BY 1, 2)
SELECT ip, count(*) AS windows, sum(n) AS clicks, arg_min(window_start, (-n, window_start)) AS peak_start,
       max(n) AS peak_clicks
FROM w GROUP BY ip"""


def ip_burst_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ip, its busiest ten-minute window: bursts of clicks are a click-farm signal."""
    clicks = load_clicks(spark, data_dir, F.col("ip").isNotNull() & F.col("click_time").isNotNull())
    return reports.burst_windows(clicks, 10)

"""Click analytics: conversion, hourly series, delays and profiles.

Every function takes a DataFrame of distinct clicks (see
``operators.clicks.distinct_clicks``) and returns a small aggregate.  Each is
one scan with a partial aggregate before the shuffle, so a hot key (one ip
with a tenth of the clicks, one device with 93%) is pre-combined inside every
task and never lands whole in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions.numeric import int_sample_variance
from clicklens.functions.time import EPOCH, delay_seconds, epoch_seconds, round_to_hour
from clicklens.operators.ranking import global_rank
from clicklens.session import new_output_dir, write_table


def conversion_counts(clicks: DataFrame, *keys: str) -> DataFrame:
    """Clicks and download rate per combination of non-NULL ``keys``."""
    for key in keys:
        clicks = clicks.where(F.col(key).isNotNull())
    return clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("click_count"), F.avg("is_attributed").alias("prop_downloaded"))


def conversion_by(clicks: DataFrame, *keys: str) -> DataFrame:
    """``conversion_counts`` ranked busiest first.

    rank orders by click_count descending, then the keys ascending; the top-n
    report is ``rank <= n``.  The ranking is exact and distributed; it reads the
    counts more than once, so they are written first.
    """
    counts = write_table(conversion_counts(clicks, *keys), new_output_dir(clicks.sparkSession, "conversion"))
    return global_rank(counts, [("click_count", False), *[(key, True) for key in keys]], "rank")


def top_by_clicks(clicks: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` busiest values of ``key`` with their 1-based rank (a top-k)."""
    counts = (clicks.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("click_count")))
    # orderBy + limit plans as a distributed top-k; only n rows are ranked.
    top = counts.orderBy(F.desc("click_count"), F.asc(key)).limit(n)
    # The window below sees only the n rows the top-k kept.
    w = Window.orderBy(F.desc("click_count"), F.asc(key))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def clicks_per_value(clicks: DataFrame, key: str) -> DataFrame:
    """Clicks per non-NULL value of ``key``, in key order."""
    return (clicks.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("click_count"))
            .orderBy(key))


def label_counts(clicks: DataFrame, label: str = "is_attributed") -> DataFrame:
    return (clicks.groupBy(label).agg(F.count(F.lit(1)).alias("click_count"))
            .orderBy(F.desc("click_count"), label))


def label_share(clicks: DataFrame, label: str = "is_attributed") -> DataFrame:
    """Downloaded share, its complement, and both as 2-decimal percentages."""
    share = F.avg(F.when(F.col(label) == 1, 1).otherwise(0).cast("double"))
    s = clicks.agg(share.alias("downloaded_share"))
    return s.select(
        "downloaded_share",
        (F.lit(1.0) - F.col("downloaded_share")).alias("not_downloaded_share"),
    ).select(
        "downloaded_share", "not_downloaded_share",
        F.bround(F.col("downloaded_share") * 100, 2).alias("downloaded_pct"),
        F.bround(F.col("not_downloaded_share") * 100, 2).alias("not_downloaded_pct"),
    )


def hourly(clicks: DataFrame, time_col: str = "click_time") -> DataFrame:
    """Clicks and download rate per click time rounded to the nearest hour."""
    return (clicks.where(F.col(time_col).isNotNull())
            .groupBy(round_to_hour(time_col).alias("click_rnd"))
            .agg(F.count(F.lit(1)).alias("click_count"),
                 F.avg("is_attributed").alias("prop_downloaded")))


def exact_std(x) -> Column:
    """Sample deviation of an integer column from exact sums (NULL below 2)."""
    return F.sqrt(int_sample_variance(x))


def delay_summary(clicks: DataFrame, by: list[str] | None = None) -> DataFrame:
    """count, mean, std, min, interpolated quartiles and max of the delay.

    The delay is attributed_time - click_time in seconds where both are set.
    Quartiles interpolate linearly at (count - 1) * q, as the exact
    ``percentile`` aggregate does; its state is a value -> count map, bounded
    by the number of distinct delays (seconds within a few weeks), not rows.
    """
    d = clicks.select(*(by or []), delay_seconds("click_time", "attributed_time").alias("delay"))
    d = d.where(F.col("delay").isNotNull())
    for b in by or []:
        d = d.where(F.col(b).isNotNull())
    q = F.percentile("delay", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    aggs = [F.count("delay").alias("count"),
            F.avg("delay").alias("mean"),
            exact_std("delay").alias("std"),
            F.min("delay").alias("min"),
            q.alias("_q"),
            F.max("delay").alias("max")]
    g = d.groupBy(*by).agg(*aggs) if by else d.agg(*aggs)
    return g.select(*(by or []), "count", "mean", "std", "min",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), "max")


def first_in_order(clicks: DataFrame, n: int, order: str = "click_seq") -> DataFrame:
    """The first ``n`` rows in file order (a distributed top-k)."""
    return clicks.orderBy(order).limit(n)


def first_attributed(clicks: DataFrame, n: int = 15) -> DataFrame:
    downloads = clicks.where(F.col("is_attributed") == 1)
    return (first_in_order(downloads, n)
            .withColumn("delay_seconds", delay_seconds("click_time", "attributed_time")))


def profile_columns(clicks: DataFrame) -> DataFrame:
    """Column position, name, type, non-NULL count and total clicks."""
    cols = clicks.columns
    agg = clicks.agg(F.count(F.lit(1)).alias("_clicks"),
                     *[F.count(c).alias(f"_nn_{i}") for i, c in enumerate(cols)])
    stack = ", ".join(
        f"{i + 1}, '{c}', '{clicks.schema[c].dataType.simpleString()}', _nn_{i}"
        for i, c in enumerate(cols))
    return agg.selectExpr(
        f"stack({len(cols)}, {stack}) AS (position, column, data_type, non_null)",
        "_clicks AS clicks",
    ).select(F.col("position").cast("int"), "column", "data_type",
             F.col("non_null").cast("long"), "clicks")


def distinct_code_counts(clicks: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct values per column, counting NULL as one more value."""
    aggs = []
    for i, c in enumerate(columns):
        aggs.append((F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(f"_d{i}"))
    agg = clicks.agg(*aggs)
    stack = ", ".join(f"'{c}', _d{i}" for i, c in enumerate(columns))
    return agg.selectExpr(f"stack({len(columns)}, {stack}) AS (column, distinct_values)") \
        .select("column", F.coalesce(F.col("distinct_values").cast("long"), F.lit(0)).alias("distinct_values"))


def describe_nominal(clicks: DataFrame, columns: list[str]) -> DataFrame:
    """pandas-style ``describe`` of columns treated as nominal.

    count, unique, top (most frequent, ties to the smallest, as text), freq,
    and first/last for time columns.  Values are unpivoted and counted per
    (column, value) with a partial aggregate, so a dominant value costs one
    row per task, not one task.
    """
    spark = clicks.sparkSession
    schema = clicks.schema
    is_time = {c: isinstance(schema[c].dataType, (T.TimestampNTZType, T.TimestampType)) for c in columns}
    parts = []
    for c in columns:
        num = F.lit(None).cast("long") if is_time[c] else F.col(c).cast("long")
        tim = F.col(c).cast("timestamp_ntz") if is_time[c] else F.lit(None).cast("timestamp_ntz")
        parts.append(F.struct(F.lit(c).alias("column"), num.alias("v_num"), tim.alias("v_time")))
    long_form = (clicks.select(F.explode(F.array(*parts)).alias("p")).select("p.*")
                 .where(F.col("v_num").isNotNull() | F.col("v_time").isNotNull()))
    freq = long_form.groupBy("column", "v_num", "v_time").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("v_num"), F.col("v_time")))
    per_col = freq.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        best.alias("_best"),
        F.min("v_time").alias("first"),
        F.max("v_time").alias("last"),
    )
    names = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column")) for i, c in enumerate(columns)])))
    top_text = F.coalesce(
        F.col("_best.v_num").cast("string"),
        F.col("_best.v_time").cast("string"))
    return (F.broadcast(names).join(per_col, "column", "left")
            .select("column",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                    F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
                    top_text.alias("top"),
                    (-F.col("_best.neg_n")).cast("long").alias("freq"),
                    F.col("first"), F.col("last"), "position")
            .orderBy("position").drop("position"))


def ip_activity_profile(clicks: DataFrame) -> DataFrame:
    """Per-ip screening profile: volume, downloads, diversity and active span."""
    downloads = F.sum(F.when(F.col("is_attributed") == 1, 1).otherwise(0)).cast("long")
    return (clicks.where(F.col("ip").isNotNull())
            .groupBy("ip")
            .agg(F.count(F.lit(1)).alias("click_count"),
                 downloads.alias("downloads"),
                 F.count_distinct("app").alias("apps"),
                 F.count_distinct("device").alias("devices"),
                 F.count_distinct("os").alias("oses"),
                 F.count_distinct("channel").alias("channels"),
                 F.count_distinct(F.floor(epoch_seconds("click_time") / 3600)).alias("active_hours"),
                 F.min("click_time").alias("first_click"),
                 F.max("click_time").alias("last_click"))
            .select("ip", "click_count", "downloads",
                    (F.col("downloads") / F.col("click_count")).alias("prop_downloaded"),
                    *[F.col(c).cast("long").alias(c) for c in
                      ("apps", "devices", "oses", "channels", "active_hours")],
                    F.col("first_click").cast("timestamp_ntz").alias("first_click"),
                    F.col("last_click").cast("timestamp_ntz").alias("last_click")))


def burst_windows(clicks: DataFrame, minutes: int = 10) -> DataFrame:
    """Per ip: active windows, clicks, and the busiest fixed window of ``minutes``.

    Windows are aligned to 1970-01-01 00:00:00.  Counts per (ip, window) are
    partial aggregates; an ip then has one row per active window, bounded by
    the span of the log, so even the busiest ip reduces in one small group.
    Ties between windows go to the earliest.
    """
    width = minutes * 60
    start = F.timestamp_add("SECOND", F.floor(epoch_seconds("click_time") / width) * width, F.expr(EPOCH))
    per_window = (clicks.where(F.col("ip").isNotNull() & F.col("click_time").isNotNull())
                  .groupBy("ip", start.alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("window_start").alias("start")))
    return (per_window.groupBy("ip")
            .agg(F.count(F.lit(1)).alias("windows"), F.sum("n").alias("clicks"), best.alias("_best"))
            .select("ip", F.col("windows").cast("long"), F.col("clicks").cast("long"),
                    F.col("_best.start").alias("peak_start"), (-F.col("_best.neg")).cast("long").alias("peak_clicks")))

"""Approximate aggregates in bounded memory.

* distinct counts: HyperLogLog++ (``approx_count_distinct``);
* quantiles: the Greenwald-Khanna summary behind ``percentile_approx``;
* distinct users of any period: HyperLogLog sketches per hour, stored and merged later;
* heavy hitters: the frequent-items sketch behind ``approx_top_k``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.time import delay_seconds, hour_start


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """(column, distinct_values) estimated with relative deviation ``rsd``; NULL not counted."""
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_d{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"'{c}', CAST(_d{i} AS BIGINT)" for i, c in enumerate(columns))
    return agg.selectExpr(f"stack({len(columns)}, {stack}) AS (column, distinct_values)")


def approx_distinct_per_key(df: DataFrame, key: str, column: str, name: str,
                            rsd: float = 0.03) -> DataFrame:
    """Estimated distinct non-NULL ``column`` values per non-NULL ``key``.

    Each group keeps a HyperLogLog sketch of 2**11 registers (a few KB), so
    memory is bounded per key however many rows the key has.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.approx_count_distinct(column, rsd).cast("long").alias(name)))


def approx_delay_quartiles(clicks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact count, min and max, and approximate quartiles of the delay.

    Quartile rank error is at most count / accuracy.
    """
    d = clicks.select(delay_seconds("click_time", "attributed_time").alias("delay")).where(
        F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.25, 0.5, 0.75], accuracy)
    return d.agg(F.count("delay").alias("count"), F.min("delay").alias("min"), q.alias("_q"),
                 F.max("delay").alias("max")).select(
        "count", "min", F.col("_q")[0].cast("long").alias("p25"), F.col("_q")[1].cast("long").alias("p50"),
        F.col("_q")[2].cast("long").alias("p75"), "max")


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, tracked: int = 100_000) -> DataFrame:
    """Keys holding at least ``share`` of the non-NULL rows, with estimated counts.

    The frequent-items sketch keeps at most ``tracked`` keys, so its counts are
    off by a few rows in ``tracked`` at most.
    """
    most = int(1 / share) + 1
    found = df.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k({key}, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("rows"))
    return found.select(F.explode("top").alias("t"), "rows").where(F.col("t.count") >= F.col("rows") * F.lit(share)) \
        .select(F.col("t.item").alias(key), F.col("t.count").alias("click_count"))


#: Sketches have 2 to this power registers: about 1.3% deviation in at most 4 KB.
SKETCH_BITS = 12


def hourly_users(clicks: DataFrame) -> DataFrame:
    """(app, hour, users): a sketch of the users who clicked each app in each hour.

    A user is an ip, device and os together; clicks that lack one of them, the app or the
    time are left out.  Copies of a click change nothing.
    """
    known = " AND ".join(f"{c} IS NOT NULL" for c in ("ip", "device", "os", "app", "click_time"))
    user = F.xxhash64("ip", "device", "os")
    return clicks.where(known).groupBy("app", hour_start("click_time").alias("hour")) \
        .agg(F.hll_sketch_agg(user, F.lit(SKETCH_BITS)).alias("users"))


def users_in_periods(summaries: DataFrame, periods: list[tuple[datetime, datetime]]) -> DataFrame:
    """Estimated distinct users per app in each period, from hourly sketches alone.

    A period includes its first hour and excludes its end; periods may overlap.
    """
    moment = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    spans = F.array(*[F.struct(moment(start).alias("period_start"), moment(end).alias("period_end")) for start, end in periods])
    within = F.filter(spans, lambda p: (p["period_start"] <= F.col("hour")) & (F.col("hour") < p["period_end"]))
    return summaries.select("app", "users", F.inline(within)).groupBy("period_start", "period_end", "app") \
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))

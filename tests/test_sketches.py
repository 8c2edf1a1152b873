"""Approximate and sampling jobs against exact values, within their stated error bounds."""

import math

from pyspark.sql import functions as F

from clicklens.functions.time import delay_seconds
from clicklens.operators import sketches as operators
from clicklens.plans import sampling, sketches
from clicklens.plans.common import load_clicks
from clicklens.sources.tables import CODE_COLUMNS


def test_approx_distinct_codes_within_five_percent(spark, sf001):
    log = spark.read.parquet(f"{sf001}/click_log.parquet")
    exact = log.agg(*[F.count_distinct(c).alias(c) for c in CODE_COLUMNS]).collect()[0]
    for r in sketches.approx_distinct_codes(spark, sf001).collect():
        assert abs(r["distinct_values"] - exact[r["column"]]) <= 0.05 * exact[r["column"]]


def test_approx_ip_distinct_apps(spark, sf001):
    got = sketches.approx_ip_distinct_apps(spark, sf001)
    exact = (spark.read.parquet(f"{sf001}/click_log.parquet").where("ip IS NOT NULL")
             .groupBy("ip").agg(F.count_distinct("app").alias("exact")))
    j = got.join(exact, "ip", "full")
    total = j.count()
    ok = j.where((F.abs(F.col("apps") - F.col("exact")) <= F.greatest(F.col("exact") * 0.05, F.lit(0)))
                 | ((F.col("exact") < 20) & (F.abs(F.col("apps") - F.col("exact")) <= 1))).count()
    assert total == exact.count() and ok >= 0.95 * total


def test_approx_delay_quartiles_rank_error(spark, sf001):
    r = sketches.approx_delay_quartiles(spark, sf001).collect()[0]
    delays = sorted(x[0] for x in load_clicks(spark, sf001).select(
        delay_seconds("click_time", "attributed_time")).collect() if x[0] is not None)
    n = len(delays)
    assert r["count"] == n and r["min"] == delays[0] and r["max"] == delays[-1]
    for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
        lo = sum(1 for d in delays if d < v)
        hi = sum(1 for d in delays if d <= v)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_is_uniform_and_repeatable(spark, sf001):
    a = sampling.sample_click_log(spark, sf001, n=10_000, seed=3)
    b = sampling.sample_click_log(spark, sf001, n=10_000, seed=3)
    assert a.count() == 10_000 and a.select("click_seq").distinct().count() == 10_000
    assert a.select("click_seq").exceptAll(b.select("click_seq")).count() == 0
    clicks = load_clicks(spark, sf001)
    p = clicks.agg(F.avg((F.col("is_attributed") == 1).cast("double"))).collect()[0][0]
    s = a.agg(F.avg((F.col("is_attributed") == 1).cast("double"))).collect()[0][0]
    assert abs(s - p) <= 4 * math.sqrt(p * (1 - p) / 10_000)
    top = clicks.groupBy("ip").count().orderBy(F.desc("count")).first()["ip"]
    share = clicks.agg(F.avg(F.coalesce((F.col("ip") == top).cast("double"), F.lit(0.0)))).collect()[0][0]
    sample_share = a.agg(F.avg(F.coalesce((F.col("ip") == top).cast("double"), F.lit(0.0)))).collect()[0][0]
    assert abs(sample_share - share) <= 4 * math.sqrt(share * (1 - share) / 10_000)


def test_users_of_any_period_come_from_hourly_summaries(spark, odd_dir, tmp_path):
    log = spark.read.parquet(f"{odd_dir}/click_log.parquet").dropna(subset=["ip", "device", "os", "app", "click_time"])
    moment = lambda t: F.lit(str(t)).cast("timestamp_ntz")
    exact = {}
    for start, end in sketches.PERIODS:
        within = log.where((F.col("click_time") >= moment(start)) & (F.col("click_time") < moment(end)))
        exact |= {(start, end, r["app"]): r["n"] for r in
                  within.groupBy("app").agg(F.count_distinct("ip", "device", "os").alias("n")).collect()}
    # Summaries may also be appended day by day; only merging order differs then.
    folder = f"{tmp_path}/users"
    for day in range(4, 8):
        operators.hourly_users(log.where(F.dayofmonth("click_time") == day)).write.mode("append").parquet(folder)
    by_day = operators.users_in_periods(spark.read.parquet(folder), sketches.PERIODS)
    for estimated in (sketches.app_users_any_period(spark, odd_dir), by_day):
        found = {tuple(r)[:3]: r["users"] for r in estimated.collect()}
        assert found.keys() == exact.keys()
        close = [abs(found[k] - n) <= (1 if n < 20 else 0.05 * n) for k, n in exact.items()]
        assert sum(close) >= 0.95 * len(close)

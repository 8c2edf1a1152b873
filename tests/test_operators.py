"""Hand-computed cases and properties of the building blocks."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicklens.functions.time import round_to_hour
from clicklens.operators import ranking
from clicklens.operators.clicks import distinct_clicks
from clicklens.operators.features import FEATURE_NAMES, add_group_features, narrow_counts, with_time_parts
from clicklens.operators.folds import stratified_folds
from clicklens.operators.ranking import global_rank, running_count
from clicklens.operators.reports import delay_summary
from clicklens.operators.sketches import heavy_hitters

T = dt.datetime
SCHEMA = ("click_seq long, ip long, app int, device int, os int, channel long, click_time timestamp_ntz, "
          "attributed_time timestamp_ntz, is_attributed int")
# Seven clicks with file order differing from time order.
CLICKS = [
    (0, 1, 10, 1, 5, 100, T(2024, 1, 1, 0, 30), None, 0),
    (1, 1, 10, 1, 5, 100, T(2024, 1, 1, 1, 30), T(2024, 1, 1, 1, 31), 1),
    (2, 1, 10, 1, 6, 100, T(2024, 1, 2, 5, 0), None, 0),
    (3, 1, 11, 2, 5, 101, T(2024, 1, 1, 1, 30), None, 0),
    (4, 2, 10, 1, 5, 102, T(2024, 1, 1, 23, 30), T(2024, 1, 2, 0, 0), 1),
    (5, 2, 11, 1, 5, 101, T(2024, 1, 1, 0, 30, 1), None, 0),
    (6, 3, 12, 1, 5, 100, T(2024, 1, 1, 2, 30), T(2024, 1, 1, 2, 30, 10), 1),
]
EXPECTED = {
    "ip_nuniq_channel": [2, 2, 2, 2, 2, 2, 1],
    "ip_day_nuniq_hour": [2, 2, 1, 2, 2, 2, 1],
    "ip_nuniq_app": [2, 2, 2, 2, 2, 2, 1],
    "ip_app_nuniq_os": [2, 2, 2, 1, 1, 1, 1],
    "ip_nuniq_device": [2, 2, 2, 2, 1, 1, 1],
    "app_nuniq_channel": [2, 2, 2, 1, 2, 1, 1],
    "ip_device_os_nuniq_app": [1, 1, 1, 1, 2, 2, 1],
    "ip_day_hour_count": [1, 2, 1, 2, 1, 1, 1],
    "ip_app_count": [3, 3, 3, 1, 1, 1, 1],
    "ip_app_os_count": [2, 2, 1, 1, 1, 1, 1],
    "ip_day_channel_var_hour": [0.5, 0.5, None, None, None, None, None],
    "ip_app_os_var_hour": [0.5, 0.5, None, None, None, None, None],
    "ip_app_channel_var_day": [1 / 3, 1 / 3, 1 / 3, None, None, None, None],
    "ip_app_channel_mean_hour": [2, 2, 2, 1, 23, 0, 2],
    "ip_device_os_seq": [0, 1, 0, 0, 0, 1, 0],
    "ip_seq": [0, 1, 2, 3, 0, 1, 0],
}


@pytest.fixture(scope="module")
def clicks(spark):
    return spark.createDataFrame(CLICKS, SCHEMA)


def test_group_features_hand_computed(clicks):
    out = add_group_features(with_time_parts(clicks), FEATURE_NAMES).orderBy("click_seq").collect()
    assert len(out) == 7
    for name, expected in EXPECTED.items():
        got = [r[name] for r in out]
        for g, e in zip(got, expected):
            assert (g is None and e is None) or math.isclose(g, e, rel_tol=1e-12), (name, got, expected)


def test_copies_are_dropped_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TASK_ROWS", 1)
    log = spark.createDataFrame(CLICKS * 20, SCHEMA)
    found = distinct_clicks(log)
    assert found.rdd.getNumPartitions() == 140 and sorted(r["click_seq"] for r in found.collect()) == list(range(7))


def test_a_task_of_an_exchange_gets_few_rows(spark):
    # A hash table over more rows than this takes hundreds of megabytes.
    assert ranking.dealt(spark.range(10), 1 << 24, "id").rdd.getNumPartitions() >= 128


def test_feature_keeps_null_key_rows(spark):
    rows = CLICKS + [(7, None, 10, 1, 5, 100, T(2024, 1, 1, 3, 0), None, 0)]
    out = add_group_features(with_time_parts(spark.createDataFrame(rows, SCHEMA)), ["ip_nuniq_app", "ip_seq"])
    r = out.where("click_seq = 7").collect()[0]
    assert out.count() == 8 and r["ip_nuniq_app"] is None and r["ip_seq"] is None


def test_round_to_hour_half_even(clicks):
    got = [r[0] for r in clicks.orderBy("click_seq").select(round_to_hour("click_time")).collect()]
    hours = [int((t - T(2024, 1, 1)).total_seconds() // 3600) for t in got]
    assert hours == [0, 2, 29, 2, 24, 1, 2]


def test_delay_summary_example(spark):
    df = spark.createDataFrame([(i, T(2024, 1, 1), T(2024, 1, 1) + dt.timedelta(seconds=s)) for i, s in
                                enumerate([10, 60, 1800])], "k long, click_time timestamp_ntz, attributed_time timestamp_ntz")
    r = delay_summary(df).collect()[0]
    assert r["count"] == 3 and r["min"] == 10 and r["max"] == 1800
    assert round(r["mean"], 2) == 623.33 and round(r["std"], 2) == 1019.33
    assert (r["p25"], r["p50"], r["p75"]) == (35.0, 60.0, 930.0)


def test_delay_summary_empty(spark):
    df = spark.createDataFrame([], "click_time timestamp_ntz, attributed_time timestamp_ntz")
    r = delay_summary(df).collect()[0]
    assert r["count"] == 0 and r["mean"] is None and r["p50"] is None


SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0), (0.1, 0)]


def test_folds_example(spark):
    df = spark.createDataFrame([(i, 1) for i in range(7)], "k long, y int")
    got = [r["fold"] for r in stratified_folds(df, 5, "y", "k").orderBy("k").collect()]
    assert got == [0, 0, 1, 1, 2, 3, 4]


def test_running_count_does_not_depend_on_buckets(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("seq"), (F.col("id") % 7 == 0).cast("int").alias("key"))
    a = running_count(df, ["key"], "seq", "n", bucket_width=64).orderBy("seq").collect()
    b = running_count(df, ["key"], "seq", "n", bucket_width=1 << 20).orderBy("seq").collect()
    assert [r["n"] for r in a] == [r["n"] for r in b]


def test_global_rank_matches_window(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("key"), (F.col("id") * 7919 % 37).alias("cnt"))
    ranked = global_rank(df, [("cnt", False), ("key", True)], buckets=8, sample_rows=500)
    w = Window.orderBy(F.desc("cnt"), "key")
    expected = df.withColumn("r", F.row_number().over(w))
    assert ranked.join(expected, "key").where("rank != r").count() == 0


def test_heavy_hitters_against_exact(spark):
    # One key with a third of the rows, a few at 2-5%, a long tail.
    df = spark.range(0, 60000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 50 == 1, F.lit(2))
        .when(F.col("id") % 40 == 2, F.lit(3)).otherwise(F.col("id") % 9000 + 100).alias("ip"))
    got = {r["ip"]: r["click_count"] for r in heavy_hitters(df, "ip", 0.01, tracked=10_000).collect()}
    exact = {r["ip"]: r["count"] for r in df.groupBy("ip").count().collect()}
    total = sum(exact.values())
    must = {k for k, v in exact.items() if v >= 0.01 * total}
    assert must <= set(got)
    assert all(exact[k] >= 0.009 * total for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * total for k in got)


def test_narrow_wraps_300_apps(spark):
    rows = [(i, 1, i, 1, 1, 1, T(2024, 1, 1), None, 0) for i in range(300)]
    feats = add_group_features(with_time_parts(spark.createDataFrame(rows, SCHEMA)))
    r = narrow_counts(feats).where("click_seq = 0").collect()[0]
    assert r["ip_nuniq_app"] == 44


def test_burst_windows_ties_go_to_the_earliest(spark):
    from clicklens.operators.reports import burst_windows
    rows = [(0, 1, T(2024, 1, 1, 0, 1)), (1, 1, T(2024, 1, 1, 0, 9)), (2, 1, T(2024, 1, 1, 0, 25)),
            (3, 1, T(2024, 1, 1, 0, 29)), (4, 1, T(2024, 1, 1, 1, 0)), (5, 2, None), (6, None, T(2024, 1, 1))]
    df = spark.createDataFrame(rows, "click_seq long, ip long, click_time timestamp_ntz")
    out = {r["ip"]: r for r in burst_windows(df, 10).collect()}
    assert set(out) == {1}
    r = out[1]
    assert (r["windows"], r["clicks"], r["peak_clicks"]) == (3, 5, 2)
    assert r["peak_start"] == T(2024, 1, 1, 0, 0)

"""Rules of the CSV feed on hand-written lines, exact sums, and streams whose oldest clicks come last."""

import datetime as dt

from pyspark.sql import functions as F

from clicklens.functions.numeric import int_sample_variance
from clicklens.plans import ingest, staging
from clicklens.sources import feed
from clicklens.sources.tables import CLICK_LOG_SCHEMA, FEED_LINES_SCHEMA
from clicklens.streaming import monitors


def test_times_and_carriage_returns(spark):
    rows = spark.createDataFrame([("2026-05-04 10:00:59",), ("2026-05-04 10:00:60",), ("2026-05-04 10:00:00\n",),
                                  ("2026-02-30 10:00:00",)], "t string")
    assert [r[0] for r in rows.select(feed.parse_time(F.col("t"))).collect()] == [
        dt.datetime(2026, 5, 4, 10, 0, 59), None, None, None]
    lines = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",)], "t string")
    assert [r[0] for r in lines.select(feed.strip_cr(F.col("t"))).collect()] == ["a", "a\r", "a"]


def _feed(spark, path, app, more=()):
    head = "ip,app,device,os,channel,click_time,attributed_time,is_attributed"
    swapped = "ip,app,device,os,channel,click_time,is_attributed,attributed_time"
    lines = [("a.csv", 1, head), ("a.csv", 2, f"5,{app},1,13,3000000000,2026-05-04 10:00:00,,0"),
             ("b.csv", 1, swapped), ("b.csv", 2, "6,7,1,13,2,2026-05-04 10:00:00,1,2026-05-04 11:00:00"),
             *(("b.csv", 3 + k, line) for k, line in enumerate(more))]
    at = dt.datetime(2026, 5, 4)
    spark.createDataFrame([(k, f, at, n, line) for k, (f, n, line) in enumerate(lines)], FEED_LINES_SCHEMA) \
        .write.parquet(f"{path}/feed_lines.parquet")
    return str(path)


def test_inferred_types_cover_all_files(spark, tmp_path):
    kinds = dict(staging.scan_feed_inferred(spark, _feed(spark, tmp_path / "clean", "3")).dtypes)
    assert (kinds["app"], kinds["channel"], kinds["click_time"]) == ("int", "bigint", "timestamp_ntz")
    broken = staging.scan_feed_inferred(spark, _feed(spark, tmp_path / "broken", "x3"))
    assert dict(broken.dtypes)["app"] == "string" and {r["app"] for r in broken.collect()} == {"x3", "7"}


def test_short_and_long_lines_are_kept(spark, tmp_path):
    lines = ["8,9,1", "10,11,1,13,2,2026-05-04 10:00:00,0,,spare"]
    found = staging.scan_feed_inferred(spark, _feed(spark, tmp_path, "3", lines))
    rows = {r["ip"]: (r["app"], r["device"], r["os"], r["is_attributed"]) for r in found.collect()}
    assert rows == {5: (3, 1, 13, 0), 6: (7, 1, 13, 1), 8: (9, 1, None, None), 10: (11, 1, 13, 0)}
    assert dict(found.dtypes)["click_time"] == "timestamp_ntz"


def test_ingest_can_be_repeated_into_one_folder(spark, tmp_path):
    source = _feed(spark, tmp_path / "in", "3")
    for _ in range(2):
        assert ingest.ingest_labelled_feed(spark, source, f"{tmp_path}/out").count() == 2


def test_squares_of_long_delays_do_not_overflow(spark):
    delays = spark.range(4_000_000).select((F.lit(1_700_000) + F.col("id") % 2).alias("d"))
    assert abs(delays.agg(int_sample_variance("d")).first()[0] - 0.25) < 1e-6


def test_monitors_count_clicks_that_arrive_last(spark, sf0001, tmp_path):
    log = spark.read.schema(CLICK_LOG_SCHEMA).parquet(f"{sf0001}/click_log.parquet").where("click_seq < 6000")
    # The newest third arrives first, the oldest last, and one old part once more at the end.
    for low, high in ((4000, 6000), (2000, 4000), (0, 2000), (4500, 4600)):
        log.where(f"click_seq >= {low} and click_seq < {high}").write.mode("append").parquet(f"{tmp_path}/in")
    clicks = spark.readStream.schema(CLICK_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    monitors.start_hourly_conversion(clicks, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    streamed = monitors.hourly_conversion_result(spark, f"{tmp_path}/out").agg(F.sum("click_count")).first()[0]
    assert streamed == log.dropDuplicates(["click_seq"]).where("click_time is not null").count()


def test_hourly_monitor_keeps_no_state_row_per_click(spark, tmp_path):
    at = lambda hour: dt.datetime(2026, 5, 4, hour)
    first = [(1, 7, 3, 1, 13, 100, at(10), at(11), 1), (2, 7, 4, 1, 13, 100, at(10), None, 0)]
    # A copy of the first click comes a micro-batch later, with a new click of its hour.
    second = [first[0], (3, 8, 3, 1, 13, 100, at(10), None, 0), (4, 8, 3, 1, 13, 100, at(12), None, 0)]
    for rows in (first, second):
        spark.createDataFrame(rows, CLICK_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    clicks = spark.readStream.schema(CLICK_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    query = monitors.start_hourly_conversion(clicks, f"{tmp_path}/out", f"{tmp_path}/state")
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    found = {r["click_rnd"].hour: (r["click_count"], r["prop_downloaded"])
             for r in monitors.hourly_conversion_result(spark, f"{tmp_path}/out").collect()}
    assert found == {10: (3, 1 / 3), 12: (1, 0.0)}


def test_ip_monitor_knows_an_app_that_returns_later(spark, tmp_path):
    at = lambda hour: dt.datetime(2026, 5, 4, hour)
    first = [(1, 7, 3, 1, 13, 100, at(12), at(13), 1), (2, 7, None, 1, 13, 100, at(10), None, 0)]
    second = [first[0], (3, 7, 3, 1, 13, 100, at(11), None, 0), (4, 7, 5, 1, 13, 100, None, None, 0)]
    for rows in (first, second):
        spark.createDataFrame(rows, CLICK_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    clicks = spark.readStream.schema(CLICK_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    query = monitors.start_ip_activity(clicks, f"{tmp_path}/out", f"{tmp_path}/state")
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    assert [tuple(r) for r in monitors.ip_activity_result(spark, f"{tmp_path}/out").collect()] == [(7, 4, 1, 2, at(12))]

"""Nightly runs: what they train on and score, repeated runs, late deliveries, and nights without labels."""

import datetime as dt

from pyspark.sql import functions as F

from clicklens.plans import nightly
from clicklens.sources import feed

HEAD = "ip,app,device,os,channel,click_time,attributed_time,is_attributed"
UNLABELLED = "click_id,ip,app,device,os,channel,click_time"


def _lines(spark, deliveries):
    rows, line_id = [], 0
    for name, received, texts in deliveries:
        for number, text in enumerate(texts, 1):
            line_id += 1
            rows.append((line_id, name, received, number, text))
    return spark.createDataFrame(rows, "line_id long, file_name string, received_at timestamp_ntz, line_no int, line string")


def _click(label, app=3):
    return f"7,{app},1,13,9,2026-01-01 10:00:00,,{label}"


def test_runs_see_only_what_had_arrived(spark, tmp_path):
    day = lambda d, h=9: dt.datetime(2026, 1, d, h)
    score = lambda *ids: [UNLABELLED, *[f"{i},7,3,1,13,9,2026-01-01 11:00:00" for i in ids]]
    lines = _lines(spark, [
        ("u1", day(1), score(1, 1, 2)), ("u1", day(1, 12), score(2, 3, "x")),
        ("a", day(2), [HEAD, *[_click(k % 2, k % 2) for k in range(20)], _click(5)]), ("u2", day(2), score(4)),
        ("a", day(3), [HEAD, _click(1), _click(0), _click(0)]), ("u1", day(3), score(9)), ("none", day(3), [""])])
    store = str(tmp_path)
    for d in (1, 2, 3):
        nightly.run_night(spark, lines, dt.date(2026, 1, d), store, rounds=2)
    found = nightly.nightly_scores(spark, store).orderBy("run_date", "click_id").collect()
    assert [(r["run_date"].day, r["click_id"], r["trained_on"]) for r in found] == [(1, 2, 0), (1, 3, 0), (2, 4, 20), (3, 9, 3)]
    assert [r["probability"] is None for r in found] == [True, True, False, False]
    # A repeated run takes the place of the first and sees nothing of later nights.
    nightly.run_night(spark, lines, dt.date(2026, 1, 2), store, rounds=2)
    assert nightly.nightly_scores(spark, store).orderBy("run_date", "click_id").collect() == found
    rejected = spark.read.parquet(f"{nightly.run_folders(spark, store)[dt.date(2026, 1, 2)]}/quarantine").collect()
    assert [r["reason"] for r in rejected] == ["bad_label"]


def test_replay_of_the_feed(spark, sf0001, tmp_path):
    scores = nightly.score_nightly_deliveries(spark, sf0001, f"{tmp_path}/nights", rounds=2)
    lines = spark.read.parquet(f"{sf0001}/feed_lines.parquet")
    assert scores.where("probability IS NULL AND trained_on > 0 OR probability NOT BETWEEN 0 AND 1").count() == 0
    assert scores.groupBy("run_date", "click_id").count().where("count > 1").count() == 0
    for row in scores.select("run_date", "trained_on").distinct().collect():
        known = lines.where(F.to_date("received_at") <= F.lit(row["run_date"]))
        assert feed.ingest(known).count() == row["trained_on"]
    last = lines.agg(F.to_date(F.max("received_at"))).first()[0]
    current = feed.valid_from(feed.current_checked(lines).where(F.to_date("received_at") == F.lit(last)), False)
    assert scores.where(F.col("run_date") == F.lit(last)).count() == current.select("click_id").distinct().count()


def test_no_lines(spark, tmp_path):
    _lines(spark, [("a", dt.datetime(2026, 1, 1), [HEAD])]).where("false").write.parquet(f"{tmp_path}/feed_lines.parquet")
    assert nightly.score_nightly_deliveries(spark, str(tmp_path), f"{tmp_path}/nights").count() == 0

"""Channel screening and paired model comparison against SQL, with narrow ranges and on worked examples."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clicklens.operators.paired_auc import compare
from clicklens.plans import channels, monitoring
from clicklens.plans.common import load_clicks
from tests.compare import assert_same

JOBS = [(channels.channel_delay_ranks, channels.CHANNEL_DELAY_RANKS_SQL),
        (channels.channel_shared_users, channels.CHANNEL_SHARED_USERS_SQL),
        (monitoring.compare_deployed_models, monitoring.COMPARE_DEPLOYED_MODELS_SQL)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda value: getattr(value, "__name__", ""))
def test_matches_sql(spark, data_root, job, sql, tables):
    folder = os.path.join(data_root, tables)
    assert_same(job(spark, folder), folder, sql)


def test_delays_cut_into_ranges_and_doubled_give_the_same_ranks(spark, sf0001, tmp_path):
    clicks = load_clicks(spark, sf0001)
    expected = {r["channel"]: tuple(r)[1:] for r in channels.delay_ranks(clicks, f"{tmp_path}/whole").collect()}
    days = F.expr("timestampadd(SECOND, 2 * timestampdiff(SECOND, click_time, attributed_time), click_time)")
    for name, rows, width in (("cut", clicks, 500), ("doubled", clicks.withColumn("attributed_time", days), None)):
        found = {r["channel"]: tuple(r)[1:] for r in channels.delay_ranks(rows, f"{tmp_path}/{name}", width).collect()}
        assert found.keys() == expected.keys()
        assert all(found[c] == pytest.approx(expected[c]) for c in expected)


def test_a_lone_channel_has_no_rank(spark, tmp_path):
    start = dt.datetime(2026, 1, 1)
    rows = [(1, 7, 1, 1), (1, 7, 1, 5), (2, 7, 2, 5), (2, 8, 2, 5)]
    clicks = spark.createDataFrame([(a, c, 1, start, start + dt.timedelta(seconds=s)) for a, c, _, s in rows],
                                   "app int, channel long, is_attributed int, click_time timestamp_ntz, attributed_time timestamp_ntz")
    found = {r["channel"]: (r["downloads"], r["mean_rank"]) for r in channels.delay_ranks(clicks, str(tmp_path)).collect()}
    assert found == {7: (1, 0.5), 8: (1, 0.5)}


def test_weights_add_up_to_the_users_of_several_channels(spark, sf0001):
    pairs = channels.channel_shared_users(spark, sf0001)
    both = pairs.select(F.explode(F.array("channel_a", "channel_b")).alias("channel"), "weight")
    found = {r["channel"]: r["w"] for r in both.groupBy("channel").agg(F.sum("weight").alias("w")).collect()}
    users = spark.read.parquet(f"{sf0001}/click_log.parquet").select("ip", "device", "os", "channel").dropna().distinct()
    several = users.groupBy("ip", "device", "os").count().where("count > 1")
    expected = {r["channel"]: r["count"] for r in users.join(several.drop("count"), ["ip", "device", "os"]).groupBy("channel").count().collect()}
    assert found == pytest.approx(expected)


def test_models_without_both_classes_have_no_auc(spark, tmp_path):
    rows = [(1, "a", 0.2, 1), (1, "b", 0.3, 1), (2, "a", 0.1, 1), (2, "b", 0.3, 1), (2, "c", 0.3, 1), (3, "c", 0.5, 0), (3, "d", 0.5, None)]
    scored = spark.createDataFrame(rows, "click_seq long, model_version string, score double, label int")
    found = {tuple(r) for r in compare(scored, str(tmp_path)).collect()}
    assert found == {("a", "b", 2, 0, None, None, None), ("a", "c", 1, 0, None, None, None),
                     ("b", "c", 1, 0, None, None, None), ("c", "d", 0, 1, None, None, None)}

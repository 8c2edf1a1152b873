"""Running state in time order: any cut into ranges gives the same rows, and the future changes no past row."""

import pytest
from pyspark.sql import functions as F
from clicklens.plans import screening
from clicklens.sources.tables import CLICK_LOG_SCHEMA
from clicklens.streaming import visits as visit_stream
from tests.compare import assert_same

# Made-up clicks: equal seconds, a download credited before its click, missing keys and times, one second apart from an hour.
ROWS = [
    (1, 5, 1, 1, 1, 10, 0, 50, 1), (2, 5, 1, 1, 1, 11, 0, None, 0), (3, 5, 1, 1, 1, 10, 50, None, 0), (4, 5, 1, 1, 1, 10, 51, 20, 1),
    (5, 5, 1, 1, 1, 12, 3600, 3600, 1), (6, 5, 1, 1, 1, 12, 3601, None, 1), (7, None, 1, 1, 1, None, 10, 60, 1),
    (8, 5, 2, 1, None, 10, 70, 90, 1), (9, 5, 1, 1, 1, 10, None, 90, 1), (10, 5, 1, 1, 1, 13, 3600, None, 0),
    (11, 6, 1, 2, 1, 14, 100, 300, 1), (12, 6, 1, 2, 1, None, 200, None, 0), (13, 6, 1, 2, 1, 15, 100, None, 0),
]


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clicks"))
    at = lambda c: F.when(F.col(c).isNotNull(), F.timestamp_add("SECOND", F.col(c), F.expr("TIMESTAMP_NTZ '2026-05-04 00:00:00'")))
    rows = spark.createDataFrame([*ROWS, ROWS[0], ROWS[4]], "click_seq long, ip long, app int, device int, os int, channel long, "
                                 "click_time int, attributed_time int, is_attributed int")
    rows.withColumns({c: at(c) for c in ("click_time", "attributed_time")}).coalesce(1).write.parquet(f"{folder}/rows")
    spark.read.schema(CLICK_LOG_SCHEMA).parquet(f"{folder}/rows").coalesce(1).write.parquet(f"{folder}/click_log.parquet")
    return folder


def _same_as_sql(df, folder, sql):
    assert_same(df, folder, sql.replace("FROM click_log", f"FROM read_parquet('{folder}/click_log.parquet/*.parquet')"))


def test_visits_of_a_stream_survive_a_restart(spark, sf0001, tmp_path):
    """Clicks come in delivery order, late ones included; some are delivered again after the stop."""
    log, base = spark.read.parquet(f"{sf0001}/click_log.parquet"), str(tmp_path)
    stream = lambda: visit_stream.start_click_store(
        spark.readStream.schema(CLICK_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{base}/source"),
        f"{base}/out", f"{base}/checkpoint")
    log.where("click_seq < 3000").coalesce(1).write.parquet(f"{base}/source")
    stream().awaitTermination()
    assert visit_stream.visits_so_far(spark, f"{base}/out").count() > 0
    log.where("click_seq >= 2900").coalesce(1).write.mode("append").parquet(f"{base}/source")
    stream().awaitTermination()
    assert_same(visit_stream.visits_so_far(spark, f"{base}/out"), sf0001, screening.USER_VISITS_SQL)

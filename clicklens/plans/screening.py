"""Fraud screening: what an ip blocklist would stop, and visits that look scripted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.numeric import int_sample_variance
from clicklens.functions.time import EPOCH, epoch_seconds
from clicklens.models.data import time_split
from clicklens.operators.history import MAX, RANGE_ROWS, running_before
from clicklens.operators.ranking import dealt
from clicklens.plans.common import load_clicks
from clicklens.session import new_output_dir, write_table

USER = ["ip", "device", "os"]
#: Least clicks without any download that put an ip on a blocklist.
THRESHOLDS = (10, 30, 100, 300, 1000)
#: Seconds without a click that end a visit.
SILENCE = 1800

BACKTEST_IP_BLOCKLIST_SQL = """WITH c AS (SELECT DISTINCT * FROM click_log WHERE ip IS NOT NULL AND click_time IS NOT NULL),
tr AS (SELECT ip, count(*) AS n, count(*) FILTER (WHERE is_attributed = 1) AS d FROM c
       WHERE click_time < TIMESTAMP '2026-05-07 00:00:00' GROUP BY ip),
te AS (SELECT * FROM c WHERE CAST(click_time AS DATE) = DATE '2026-05-07'),
m AS (SELECT unnest([10, 30, 100, 300, 1000]) AS min_clicks),
s AS (SELECT min_clicks, (SELECT count(*) FROM tr WHERE n >= min_clicks AND d = 0) AS blocked_ips,
  (SELECT count(*) FROM te JOIN tr USING (ip) WHERE n >= min_clicks AND d = 0) AS blocked_clicks,
  (SELECT count(*) FROM te JOIN tr USING (ip) WHERE n >= min_clicks AND d = 0 AND is_attributed = 1) AS lost_downloads FROM m)
SELECT CAST(min_clicks AS BIGINT) AS min_clicks, blocked_ips, blocked_clicks, lost_downloads,
  blocked_clicks / nullif((SELECT count(*) FROM te), 0) AS blocked_share,
  lost_downloads / nullif((SELECT count(*) FROM te WHERE is_attributed = 1), 0) AS lost_share FROM s"""


def ip_days(clicks: DataFrame) -> DataFrame:
    """Per ip, its clicks and downloads before the last day and on it."""
    def counts(part: DataFrame, name: str) -> DataFrame:
        return part.select("ip", F.lit(name).alias("part"), F.coalesce(F.col("is_attributed") == 1, F.lit(False)).alias("download"))

    train, test = time_split(clicks.where("ip IS NOT NULL"))
    return counts(train, "train").unionByName(counts(test, "test")).groupBy("ip").agg(*[
        F.count_if((F.col("part") == part) & condition).alias(f"{part}_{name}")
        for part in ("train", "test") for name, condition in (("clicks", F.lit(True)), ("downloads", F.col("download")))])


def backtest_ip_blocklist(spark: SparkSession, data_dir: str, thresholds: tuple[int, ...] = THRESHOLDS,
                          output_dir: str | None = None) -> DataFrame:
    """Clicks that blocklists from earlier days stop on the last day, and the downloads they cost.

    The list for n holds every ip with n or more earlier clicks and no download.  Lists are
    nested, so one aggregate of the log per ip answers all thresholds.  Writes the
    longest list with the ips' earlier clicks.
    """
    out = output_dir or new_output_dir(spark, "ip_blocklist")
    ips = write_table(ip_days(load_clicks(spark, data_dir, F.col("ip").isNotNull() & F.col("click_time").isNotNull())), f"{out}/ips")
    clean = ips.where("train_downloads = 0")
    clean.where(F.col("train_clicks") >= min(thresholds)).select("ip", F.col("train_clicks").alias("clicks")) \
        .write.parquet(f"{out}/blocklist")
    lists = spark.createDataFrame([(n,) for n in thresholds], "min_clicks long")
    reached = F.explode(F.filter(F.array(*[F.lit(n).cast("long") for n in thresholds]), lambda n: n <= F.col("train_clicks")))
    stopped = clean.withColumn("min_clicks", reached).groupBy("min_clicks").agg(
        F.count(F.lit(1)).alias("blocked_ips"), F.sum("test_clicks").alias("blocked_clicks"),
        F.sum("test_downloads").alias("lost_downloads"))
    totals = ips.agg(F.sum("test_clicks").alias("all_clicks"), F.sum("test_downloads").alias("all_downloads"))
    # Both sides of the cross join are a handful of rows.
    return lists.join(stopped, "min_clicks", "left").fillna(0).crossJoin(F.broadcast(totals)).select(
        "min_clicks", "blocked_ips", "blocked_clicks", "lost_downloads",
        F.try_divide("blocked_clicks", "all_clicks").alias("blocked_share"),
        F.try_divide("lost_downloads", "all_downloads").alias("lost_share"))


USER_VISITS_SQL = """WITH c AS (SELECT DISTINCT * FROM click_log WHERE ip IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL
                                                              AND click_time IS NOT NULL),
g AS (SELECT *, epoch(click_time) - lag(epoch(click_time)) OVER (PARTITION BY ip, device, os ORDER BY click_time, click_seq) AS gap FROM c),
v AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap >= 1800 THEN 1 ELSE 0 END)
             OVER (PARTITION BY ip, device, os ORDER BY click_time, click_seq) AS visit FROM g)
SELECT ip, device, os, min(click_time) AS visit_start, max(click_time) AS visit_end, count(*) AS clicks,
       count(*) FILTER (WHERE is_attributed = 1) AS downloads, count(DISTINCT app) AS apps,
       stddev_samp(CASE WHEN gap < 1800 THEN gap END) AS gap_std
FROM v GROUP BY ip, device, os, visit"""


def _in_visits(clicks: DataFrame) -> DataFrame:
    """Add the gap before each click within its visit, and the second in which the visit began."""
    so_far = Window.partitionBy(*USER).orderBy("at", "tie")
    gap = F.col("at") - F.lag("at").over(so_far)
    return clicks.withColumn("gap", gap) \
        .withColumn("start", F.when(F.col("gap").isNull() | (F.col("gap") >= SILENCE), F.col("at"))) \
        .withColumns({"gap": F.when(F.col("gap") < SILENCE, F.col("gap")), "visit": F.max("start").over(so_far)})


def _in_visits_by_range(clicks: DataFrame, width: int | None) -> DataFrame:
    """The same for users with too many clicks for one task.

    A click looks back at the user's latest earlier click, and then at the latest click that
    began a visit; both are running values, so a user is cut into time ranges of ``width`` seconds.
    """
    gap = F.col("at") - F.col("previous")
    starts = F.when(gap.isNull() | (gap >= SILENCE), F.col("at"))
    followed = running_before(clicks.withColumn("clicked_at", F.col("at")), USER, {"previous": (MAX, "clicked_at")}, width) \
        .select(*USER, "at", "tie", "app", "is_attributed", F.when(gap < SILENCE, gap).alias("gap"), starts.alias("start"))
    followed = write_table(followed, new_output_dir(clicks.sparkSession, "user_gaps"))
    return running_before(followed, USER, {"begun": (MAX, "start")}, width).withColumn("visit", F.coalesce("start", "begun"))


def _summed_up(clicks: DataFrame) -> DataFrame:
    moment = lambda c: F.timestamp_add("SECOND", c, F.expr(EPOCH))
    return clicks.groupBy(*USER, "visit").agg(
        F.max("at").alias("end"), F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.coalesce(F.col("is_attributed") == 1, F.lit(False))).alias("downloads"),
        F.count_distinct("app").alias("apps"), F.sqrt(int_sample_variance("gap")).alias("gap_std")).select(
        *USER, moment(F.col("visit")).alias("visit_start"), moment(F.col("end")).alias("visit_end"),
        "clicks", "downloads", "apps", "gap_std")


def visits(clicks: DataFrame, width: int | None = None, busy_rows: int = RANGE_ROWS) -> DataFrame:
    """Clicks of each user grouped into visits that SILENCE separates.

    The clicks of a user are brought together once, and their visits found and summed up in
    that place.  Users of an ip with more than ``busy_rows`` clicks are cut into ranges of time; with
    a ``width`` in seconds, all are.  Clicks without a full user or a time are left out.
    """
    usable = clicks.where(" AND ".join(f"{c} IS NOT NULL" for c in (*USER, "click_time")))
    events = usable.select(*USER, epoch_seconds("click_time").alias("at"), F.col("click_seq").alias("tie"), "app", "is_attributed")
    events = write_table(events, new_output_dir(clicks.sparkSession, "user_clicks"))
    if width is not None:
        return _summed_up(_in_visits_by_range(events, width))
    # At most one ip for each busy_rows clicks.
    busy = [r["ip"] for r in events.groupBy("ip").count().where(F.col("count") > busy_rows).collect()]
    found = _summed_up(_in_visits(dealt(events.where(~F.col("ip").isin(busy)), events.count(), *USER)))
    if busy:
        found = found.unionByName(_summed_up(_in_visits_by_range(events.where(F.col("ip").isin(busy)), None)))
    return found


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user; long ones with even gaps and no download look scripted."""
    return visits(load_clicks(spark, data_dir))

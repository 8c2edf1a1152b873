"""Continuously maintained click monitors: hourly conversion and per-ip activity.

Clicks arrive in any order, and a record may be delivered twice, possibly many
micro-batches apart.  Copies carry the same click_seq; ``sinks.write_new_clicks``
leaves them out, however late they come, so no click is ever lost or counted twice.

Each micro-batch counts its new clicks alone and writes one folder under its batch
id (rewritten, not duplicated, when a batch is replayed).  Hours are few, so their
rows hold the totals so far; rows of ips hold what the batch adds, and are summed
when the activity is asked for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.functions.time import round_to_hour
from clicklens.streaming import sinks


def _is_download():
    return F.when(F.col("is_attributed") == 1, 1).otherwise(0)


def _start(clicks: DataFrame, count: Callable[[DataFrame, int], DataFrame], root: str, checkpoint_dir: str,
           trigger: dict | None) -> StreamingQuery:
    """Write ``count`` of each micro-batch's new clicks; the clicks seen so far are kept with the checkpoint."""
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = sinks.write_new_clicks(batch, f"{checkpoint_dir}/clicks", batch_id)
        sinks.write_batch(count(fresh, batch_id), root, batch_id)

    writer = clicks.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _newest_hours(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest totals of each hour, or those before a micro-batch."""
    log = sinks.all_batches(spark, root, "click_rnd timestamp_ntz, click_count long, downloads long")
    if before is not None:
        log = log.where(F.col("batch") < before)
    newest = F.max_by(F.struct("click_count", "downloads"), F.col("batch"))
    return log.groupBy("click_rnd").agg(newest.alias("_v")).select("click_rnd", "_v.*")


def start_hourly_conversion(clicks: DataFrame, output_dir: str, checkpoint_dir: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep clicks and downloads per rounded hour current; late clicks update old hours."""
    root = f"{output_dir}/hours"

    def totals(fresh: DataFrame, batch_id: int) -> DataFrame:
        added = fresh.where(F.col("click_time").isNotNull()).groupBy(round_to_hour("click_time").alias("click_rnd")) \
            .agg(F.count(F.lit(1)).alias("click_count"), F.sum(_is_download()).cast("long").alias("downloads"))
        if not batch_id:
            return added
        earlier = _newest_hours(fresh.sparkSession, root, batch_id).withColumn("changed", F.lit(False))
        return added.withColumn("changed", F.lit(True)).unionByName(earlier).groupBy("click_rnd") \
            .agg(F.sum("click_count").alias("click_count"), F.sum("downloads").alias("downloads"), F.max("changed").alias("changed")) \
            .where("changed").drop("changed")

    return _start(clicks.select("click_seq", "click_time", "is_attributed"), totals, root, checkpoint_dir, trigger)


def hourly_conversion_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return _newest_hours(spark, f"{output_dir}/hours") \
        .select("click_rnd", "click_count", (F.col("downloads") / F.col("click_count")).alias("prop_downloaded"))


def start_ip_activity(clicks: DataFrame, output_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep per-ip clicks, downloads, distinct apps and last click time current.

    Rows are kept per ip and app, so that an app that returns later is known.
    """
    def added(fresh: DataFrame, batch_id: int) -> DataFrame:
        return fresh.where(F.col("ip").isNotNull()).groupBy("ip", "app") \
            .agg(F.count(F.lit(1)).alias("click_count"), F.sum(_is_download()).cast("long").alias("downloads"),
                 F.max("click_time").alias("last_click"))

    return _start(clicks.select("click_seq", "ip", "app", "click_time", "is_attributed"), added, f"{output_dir}/ips",
                  checkpoint_dir, trigger)


def ip_activity_result(spark: SparkSession, output_dir: str) -> DataFrame:
    log = sinks.all_batches(spark, f"{output_dir}/ips",
                            "ip long, app int, click_count long, downloads long, last_click timestamp_ntz")
    sums = [F.sum("click_count").alias("click_count"), F.sum("downloads").alias("downloads")]
    last = F.max("last_click").alias("last_click")
    return log.groupBy("ip", "app").agg(*sums, last).groupBy("ip").agg(*sums, F.count("app").alias("apps"), last)

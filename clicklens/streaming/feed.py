"""Continuous feed ingest with per-file replacement.

Feed lines arrive in line_id order and one delivery may span several
micro-batches.  Every micro-batch (1) appends its raw lines to a line store,
written idempotently under its batch id in folders by file name hash, and (2) re-derives the typed clicks
and quarantined records of every file name it touched from all stored lines
of that file, replacing that file's partition of the output tables (dynamic
partition overwrite).  A later delivery of a file therefore replaces the
earlier one's rows, and a replayed batch rewrites the same partitions, so a
restart neither loses nor repeats a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.sources import feed

CLICK_COLUMNS = ["file_name", "line_no", "ip", "app", "device", "os", "channel",
                 "click_time", "attributed_time", "is_attributed"]


#: Folders of the line store over which file names are spread; a micro-batch reads those of its own files.
BUCKETS = 1024


def _file_key():
    return F.sha2(F.col("file_name"), 256)


def start_feed_ingest(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    spark = lines.sparkSession
    store, clicks_root, quarantine_root = (f"{output_dir}/lines", f"{output_dir}/clicks",
                                           f"{output_dir}/quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        bucketed = batch.withColumn("bucket", F.pmod(F.xxhash64("file_name"), F.lit(BUCKETS)).cast("int"))
        folder = f"{store}/batch={batch_id:012d}"
        bucketed.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
        arrived = spark.read.schema(bucketed.schema).parquet(folder)
        touched = arrived.select("file_name").distinct()
        buckets = [row["bucket"] for row in arrived.select("bucket").distinct().collect()]
        stored = spark.read.schema(bucketed.withColumn("batch", F.lit(0).cast("long")).schema).parquet(store)
        lines_of_files = (stored.where(F.col("bucket").isin(buckets) & (F.col("batch") <= batch_id))
                          .drop("batch", "bucket").join(touched, "file_name", "left_semi"))
        typed = feed.ingest(lines_of_files, labelled=True).withColumn("file_key", _file_key())
        rejected = feed.quarantine(lines_of_files).withColumn("file_key", _file_key())
        # Files whose current delivery has no valid (or no rejected) records
        # still need their old partition replaced: write an empty marker row.
        keys = touched.withColumn("file_key", _file_key())
        (typed.unionByName(keys.withColumn("line_no", F.lit(None).cast("int")), allowMissingColumns=True)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_key").parquet(clicks_root))
        (rejected.unionByName(keys.withColumn("line_no", F.lit(None).cast("int")), allowMissingColumns=True)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_key").parquet(quarantine_root))

    writer = (lines.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_clicks(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed labelled clicks of the current delivery of every file."""
    return (spark.read.parquet(f"{output_dir}/clicks").where(F.col("line_no").isNotNull())
            .select(*CLICK_COLUMNS))


def current_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return (spark.read.parquet(f"{output_dir}/quarantine").where(F.col("line_no").isNotNull())
            .select("file_name", "line_no", "line", "reason"))

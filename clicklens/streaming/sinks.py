"""Idempotent micro-batch outputs.

Each micro-batch writes its rows under ``batch=<id>``; a batch replayed after
a failure rewrites the same folder instead of adding a second copy.  Together
with the stream's checkpoint this gives exactly-once results without a
transactional table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.ranking import dealt


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def all_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every written batch, with its ``batch`` number (empty if none yet)."""
    try:
        return spark.read.parquet(root)
    except Exception:  # nothing written yet
        return spark.createDataFrame([], schema + ", batch int")


def write_new_clicks(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write the clicks that no earlier micro-batch brought, each once, and return them.

    Only written clicks between the lowest and the highest click_seq of the batch are
    compared with it.  They are few when clicks arrive roughly in order, and Parquet
    skips the others.
    """
    span = batch.agg(F.min("click_seq").alias("low"), F.max("click_seq").alias("high"), F.count(F.lit(1)).alias("rows")).first()
    seq, rows, candidates = F.col("click_seq"), span["rows"], batch.withColumn("_known", F.lit(False))
    if batch_id:
        written = batch.sparkSession.read.parquet(root).where(F.col("batch") < batch_id) \
            .where(seq.between(span["low"], span["high"]) | seq.isNull()).select("click_seq", F.lit(True).alias("_known"))
        rows += written.count()
        candidates = candidates.unionByName(written, allowMissingColumns=True)
    values = [F.first(c).alias(c) for c in batch.columns if c != "click_seq"]
    fresh = dealt(candidates, rows, "click_seq").groupBy("click_seq").agg(*values, F.max("_known").alias("_known"))
    write_batch(fresh.where("NOT _known").drop("_known"), root, batch_id)
    return batch.sparkSession.read.schema(batch.schema).parquet(batch_path(root, batch_id))

"""Scoring of clicks as they arrive, with a model that was trained and saved before.

The probability of a click depends on the click alone, so it doesn't matter how the
stream is cut into micro-batches.  The checkpoint records which files were read, and a
micro-batch that is run again rewrites its own folder, so each click is scored once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicklens.models.data import fill_missing
from clicklens.models.learners import with_probability
from clicklens.operators.features import BASE_INPUTS, with_time_parts
from clicklens.streaming import sinks


def start_scoring(clicks: DataFrame, model_dir: str, output_dir: str, checkpoint_dir: str, key: str = "click_id",
                  trigger: dict | None = None) -> StreamingQuery:
    """Write ``key`` and download probability of each arriving click."""
    inputs = fill_missing(with_time_parts(clicks).select(key, *BASE_INPUTS), BASE_INPUTS)
    scored = with_probability(inputs, PipelineModel.load(model_dir)).select(key, "probability")
    writer = scored.writeStream.foreachBatch(lambda batch, number: sinks.write_batch(batch, f"{output_dir}/scores", number)) \
        .option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def scores(spark: SparkSession, output_dir: str, key: str = "click_id") -> DataFrame:
    """The scored clicks so far."""
    return sinks.all_batches(spark, f"{output_dir}/scores", f"{key} long, probability double").drop("batch")

"""Visits of each user from a stream of clicks.

A late click can join two visits or change the gaps within one, so the stream keeps the
clicks themselves, each once, and visits are worked out from them when asked for.
A micro-batch that is run again rewrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicklens.plans.screening import USER, visits
from clicklens.streaming import sinks

_COLUMNS = ["click_seq", *USER, "app", "click_time", "is_attributed"]
_SCHEMA = "click_seq long, ip long, device int, os int, app int, click_time timestamp_ntz, is_attributed int"


def start_click_store(clicks: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each arriving click once, however late it or a copy of it comes."""
    def write(batch: DataFrame, number: int) -> None:
        sinks.write_new_clicks(batch, f"{output_dir}/clicks", number)

    writer = clicks.select(_COLUMNS).writeStream.foreachBatch(write) \
        .option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def visits_so_far(spark: SparkSession, output_dir: str) -> DataFrame:
    """The visits that the clicks so far make."""
    return visits(sinks.all_batches(spark, f"{output_dir}/clicks", _SCHEMA))

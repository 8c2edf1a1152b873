"""The nightly job: take in the day's feed files, retrain on all labelled clicks so far, score the day's unlabelled ones.

Each run writes to a folder of its own and is listed in ``runs`` once it is complete.
A repeated run takes the place of the earlier one for its date; one that was stopped is never read.
Lines are parsed in the night they arrive and not again.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.models import learners
from clicklens.models.data import fill_missing
from clicklens.models.fitting import MAX_FIT_ROWS
from clicklens.operators.features import BASE_INPUTS, with_time_parts
from clicklens.session import new_output_dir, write_table
from clicklens.sources import feed
from clicklens.sources.tables import read_table

LABEL = "is_attributed"
RUNS = "run_date date, folder string, finished long"
SCORES = "run_date date, click_id long, trained_on long, probability double"


def run_folders(spark: SparkSession, store: str, until: dt.date | None = None) -> dict[dt.date, str]:
    """The folder of the latest complete run of each date, one entry a night."""
    latest = spark.read.schema(RUNS).parquet(f"{store}/runs").groupBy("run_date").agg(F.max_by("folder", "finished").alias("folder"))
    return {r["run_date"]: r["folder"] for r in latest.collect() if until is None or r["run_date"] <= until}


def _take_in(lines: DataFrame, folder: str) -> None:
    """Check the lines of one night; write typed clicks, rejected records and the list of deliveries."""
    checked = feed.checked_records(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, labelled in (("labelled", True), ("unlabelled", False)):
            feed.valid_from(checked, labelled, "line_id", "received_at").write.parquet(f"{folder}/{name}")
        feed.rejected_from(checked).write.parquet(f"{folder}/quarantine")
    finally:
        checked.unpersist()
    lines.select("file_name", "received_at").distinct().write.parquet(f"{folder}/deliveries")


def run_night(spark: SparkSession, lines: DataFrame, run_date: dt.date, store: str, rounds: int = 32,
              learning_rate: float = 0.3, fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Run one night and return its scores: run_date, click_id, trained_on, probability.

    Earlier nights must have run before.  Only the latest delivery of a file by that night counts.
    Without any labelled click there is no model and the probability is null.
    """
    folder = f"{store}/nights/{run_date}-{uuid.uuid4().hex}"
    _take_in(lines.where(F.to_date("received_at") == F.lit(run_date)), folder)
    earlier = run_folders(spark, store, run_date - dt.timedelta(days=1)) if _has_runs(spark, store) else {}
    so_far = lambda table: spark.read.parquet(*[f"{f}/{table}" for f in (*earlier.values(), folder)])
    current = so_far("deliveries").groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    counting = lambda clicks: fill_missing(with_time_parts(clicks.join(current, ["file_name", "received_at"], "left_semi")), BASE_INPUTS)

    labelled = write_table(counting(so_far("labelled")).select("line_id", *BASE_INPUTS, LABEL), f"{folder}/training")
    trained_on = labelled.count()
    tonight = counting(spark.read.parquet(f"{folder}/unlabelled")).groupBy("click_id") \
        .agg(F.max_by(F.struct(*BASE_INPUTS), "line_id").alias("inputs")).select("click_id", "inputs.*")
    if trained_on:
        model = learners.fit(labelled, BASE_INPUTS, learners.boosted_trees(LABEL, rounds, learning_rate), "line_id", fit_rows)
        model.save(f"{folder}/model")
        tonight = learners.with_probability(tonight, model)
    else:
        tonight = tonight.withColumn("probability", F.lit(None).cast("double"))
    scores = write_table(tonight.select(F.lit(run_date).alias("run_date"), "click_id", F.lit(trained_on).cast("long").alias("trained_on"),
                                        "probability"), f"{folder}/scores")
    spark.createDataFrame([(run_date, folder, time.time_ns())], RUNS).coalesce(1).write.mode("append").parquet(f"{store}/runs")
    return scores


def _has_runs(spark: SparkSession, store: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/runs")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def nightly_scores(spark: SparkSession, store: str) -> DataFrame:
    """The scores of all nights, from the latest complete run of each."""
    folders = run_folders(spark, store) if _has_runs(spark, store) else {}
    paths = [f"{folder}/scores" for folder in folders.values()]
    return spark.read.schema(SCORES).parquet(*paths) if paths else spark.createDataFrame([], SCORES)


def score_nightly_deliveries(spark: SparkSession, data_dir: str, store: str | None = None, rounds: int = 32,
                             fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Replay the feed night by night, one run for each date on which files arrived."""
    store = store or new_output_dir(spark, "nightly")
    lines = read_table(spark, data_dir, "feed_lines")
    for row in lines.select(F.to_date("received_at").alias("run_date")).distinct().orderBy("run_date").collect():
        run_night(spark, lines, row["run_date"], store, rounds, fit_rows=fit_rows)
    return nightly_scores(spark, store)

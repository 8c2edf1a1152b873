"""Calibration against pooling in one pass, with ties and missing values, and its laws on the tables."""

import random

import pytest
from pyspark.sql import functions as F

from clicklens.operators.calibration import calibrate
from clicklens.plans.monitoring import calibrate_model_scores


def _least_squares(rows):
    """{score: value} by the max-min formula: the greatest of the least means of intervals around a score."""
    scores = sorted({s for s, _ in rows})
    n, p = ([sum(1 if total else y for s, y in rows if s == score) for score in scores] for total in (True, False))
    mean = lambda i, j: sum(p[i:j + 1]) / sum(n[i:j + 1])
    return {score: max(min(mean(i, j) for j in range(k, len(scores))) for i in range(k + 1)) for k, score in enumerate(scores)}


@pytest.mark.parametrize("batch_rows", [10_000, 3])
def test_calibration_is_the_closest_rising_function(spark, tmp_path, batch_rows):
    draw = random.Random(2)
    groups = {"example": [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)], "single": [(0.5, 1)], None: [(0.2, 1), (0.1, 1)],
              "noise": [(k / 40, int(draw.random() < k / 50)) for k in (draw.randrange(41) for _ in range(300))],
              "falling": [(k / 10, 1 - k // 5) for k in range(10)]}
    rows = [(group, *row) for group, members in groups.items() for row in members] + [("noise", None, 1)]
    table = spark.createDataFrame(rows, "model_version string, score double, label int")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
        found = calibrate(table, f"{tmp_path}/ranges").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    expected = {(group, score): value for group, members in groups.items() for score, value in _least_squares(members).items()}
    assert {(r["model_version"], r["score"]): r["calibrated"] for r in found} == pytest.approx(expected)
    assert [expected["example", s] for s in (0.1, 0.2, 0.3, 0.4)] == [0, 0.5, 0.5, 1]


def test_no_scores(spark, tmp_path):
    assert calibrate(spark.createDataFrame([], "model_version string, score double, label int"), f"{tmp_path}/r").count() == 0


def test_laws_on_odd_tables(spark, odd_dir):
    table = calibrate_model_scores(spark, odd_dir)
    assert table.columns == ["model_version", "score", "scored", "positives", "calibrated"]
    assert table.where("calibrated < 0 OR calibrated > 1 OR calibrated IS NULL").count() == 0
    for r in table.groupBy("model_version").agg(F.sum(F.expr("scored * calibrated")).alias("sum"), F.sum("positives").alias("p")).collect():
        assert r["sum"] == pytest.approx(r["p"])
    scores = spark.read.parquet(f"{odd_dir}/model_scores.parquet").where("score IS NOT NULL")
    assert table.agg(F.sum("scored")).first()[0] == scores.select("click_seq", "model_version", "score").distinct().count()

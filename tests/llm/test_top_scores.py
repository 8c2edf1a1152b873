"""Highest inner products against scores of all pairs, with ties, copies and unusable vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import top_scores as t


def _brute_force(rows, k):
    usable = [(i, np.floor(256 * np.array(v, dtype=float))) for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for query, v in usable:
        if query % 3 == 0:
            scores = sorted((-int(v @ w), i) for i, w in usable if i != query)[:k]
            found += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)]
    return sorted(found)


@pytest.mark.parametrize("block, queries", [(16_384, 4_096), (50, 20)])
def test_scores_match_all_pairs(spark, monkeypatch, block, queries):
    monkeypatch.setattr(t, "BLOCK_ROWS", block)
    monkeypatch.setattr(t, "QUERY_ROWS", queries)
    draw = np.random.default_rng(3)
    vectors = np.vstack([draw.normal(size=(150, 4)), np.repeat(draw.normal(size=(1, 4)), 60, axis=0), np.zeros((5, 4))])
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (303, [1.0, None, 0.0, 0.0]), (306, [float("nan"), 0.0, 0.0, 0.0]),
             (309, [float("-inf"), 0.0, 0.0, 0.0]), (None, [1.0, 1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "vec_id long, embedding array<double>, score int, rank int")
    found = t.top_scores(table, F.col("vec_id") % 3 == 0, k=4)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, 4)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (3, [0.5, -1.0]), (4, [])], "vec_id long, embedding array<double>")
    found = t.top_scores(table, F.col("vec_id") % 3 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 4, 0), (0, 2, 3, -98304), (3, 1, 4, 0), (3, 2, 0, -98304)]
    assert t.top_scores(table.where("false"), F.lit(True)).count() == 0


def test_reading_stops_before_the_end_of_the_lists(monkeypatch):
    """One outstanding vector settles its query after a first look at the lists."""
    draw = np.random.default_rng(4)
    vectors = draw.integers(-10, 10, size=(6400, 3)).astype(float)
    vectors[77] = 10_000
    monkeypatch.setattr(t, "DEPTHS", (1 / 64,))
    assert list(t.highest_scores(np.array([-1]), np.ones((1, 3)), np.arange(6400), vectors, 1)) == [(-1, 77, 30_000)]


def test_scores_beyond_double_precision():
    large = np.array([[2.0 ** 30 + 1, 2.0 ** 29], [2.0 ** 30, 2.0 ** 29 + 1]])
    query = np.array([[2.0 ** 30 + 3, 1.0]])
    found = list(t.highest_scores(np.array([9]), query, np.array([1, 2]), large, 2))
    assert found == [(9, i, int(a) * (2 ** 30 + 3) + int(b)) for i, (a, b) in zip((1, 2), large)]

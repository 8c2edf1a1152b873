"""Exact search for the vectors with the highest inner products, by aggregating sorted lists.

Vectors are dealt into blocks.  Within a block, each component has a list of
its values in order, and a query reads all lists from its own best end at once.
What has been read gives every candidate a lower and an upper bound of its
score; a query stops as soon as no candidate outside a short list can still
reach its highest scores, and only the short list's scores are then completed.
Blocks are independent tasks, and each returns no more than the highest scores
of its queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries of one task; together they bound its memory.
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
#: Queries whose bounds are kept at the same time.
BOUND_ROWS = 128
#: Lists are read to these shares of their length, one after the other.
DEPTHS = (1 / 64, 1 / 16, 1 / 4, 1 / 2, 1)
#: Candidates left for each wanted score when reading stops and scores are completed.
SHORT_LIST = 8
#: Sums of whole numbers below this size are exact in double precision.
EXACT = 2.0 ** 53

_RESULT = "query_id long, vec_id long, score long"


def _whole_numbers(vectors: pd.Series, scale: float, width: int) -> np.ndarray:
    """One row of whole numbers per vector; missing trailing components count as zero."""
    numbers = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        numbers[row, :len(vector)] = vector
    return np.floor(numbers * scale)


def _bounds(queries: np.ndarray, best: np.ndarray, worst: np.ndarray) -> np.ndarray:
    return np.maximum(queries, 0) @ best.T + np.minimum(queries, 0) @ worst.T


def _complete(query: np.ndarray, candidates: np.ndarray, exact: bool) -> list[int]:
    """Scores as whole numbers of any size."""
    if exact:
        return (candidates @ query).astype(np.int64).tolist()
    whole = [int(x) for x in query]
    return [sum(a * int(b) for a, b in zip(whole, row)) for row in candidates]


def highest_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                   k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, candidate id, score) of the ``k`` highest scores of each query, ties to smaller ids."""
    size = len(ids)
    lists = np.sort(candidates, axis=0)
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * max(1, candidates.shape[1])
    exact = largest < EXACT
    slack = 0.0 if exact else largest * 2.0 ** -48
    open_queries = np.arange(len(query_ids))
    for share in DEPTHS:
        read = max(1, int(np.ceil(size * share)))
        from_top, from_bottom = lists[size - read], lists[read - 1]
        # Values not yet read lie between the last value read and the far end of the list.
        upper_best, upper_worst = np.maximum(candidates, from_top), np.minimum(candidates, from_bottom)
        lower_best = np.where(candidates >= from_top, candidates, lists[0])
        lower_worst = np.where(candidates <= from_bottom, candidates, lists[-1])
        unsettled = []
        for start in range(0, len(open_queries), BOUND_ROWS):
            part = open_queries[start:start + BOUND_ROWS]
            own = query_ids[part][:, None] == ids[None, :]
            lower = np.where(own, -np.inf, _bounds(queries[part], lower_best, lower_worst))
            upper = np.where(own, -np.inf, _bounds(queries[part], upper_best, upper_worst))
            wanted = min(k, size)
            reached = np.partition(lower, size - wanted, axis=1)[:, size - wanted]
            able = (upper >= reached[:, None] - slack) & ~own
            for row, q in enumerate(part):
                short = np.flatnonzero(able[row])
                if len(short) > SHORT_LIST * k and read < size:
                    unsettled.append(q)
                    continue
                scores = _complete(queries[q], candidates[short], exact)
                for score, vec_id in sorted(zip(scores, ids[short].tolist()), key=lambda s: (-s[0], s[1]))[:k]:
                    yield int(query_ids[q]), vec_id, score
        open_queries = np.array(unsettled, dtype=int)
        if not len(open_queries):
            return


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
               id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest-scoring other vectors of each query.

    A score is the inner product of the two vectors after every component x has
    become floor(scale * x).  Ties go to the smaller id.  Rows without an id,
    without a vector, or with a missing or non-finite component take no part.  A
    query with fewer than ``k`` other vectors gets all of them; an empty table gives
    an empty result.  A vector shorter than others counts as filled up with zeros.
    Rows that repeat an id are candidates of their own for other ids.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
                          is_query.alias("is_query")).where(F.col("vec_id").isNotNull() & finite)
    size = rows.agg(F.count(F.lit(1)), F.count_if("is_query"), F.max(F.size("vector"))).first()
    blocks, query_blocks, width = -(-size[0] // BLOCK_ROWS), -(-size[1] // QUERY_ROWS), size[2] or 0

    def dealt(number: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(max(1, number))).cast("int")

    def all_of(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(1, number) - 1)))

    candidates = rows.select("vec_id", "vector", dealt(blocks).alias("block"), all_of(query_blocks).alias("query_block"))
    queries = rows.where("is_query").select("vec_id", "vector", dealt(query_blocks).alias("query_block")) \
        .select("*", all_of(blocks).alias("block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = () if asked.empty or held.empty else highest_scores(
            asked["vec_id"].to_numpy(), _whole_numbers(asked["vector"], scale, width),
            held["vec_id"].to_numpy(), _whole_numbers(held["vector"], scale, width), k)
        return pd.DataFrame(list(found), columns=["query_id", "vec_id", "score"]).astype("int64")

    found = queries.groupBy("query_block", "block").cogroup(candidates.groupBy("query_block", "block")) \
        .applyInPandas(search, _RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")

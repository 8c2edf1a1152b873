"""Exact ranks and running counts without a single-task window.

A window with no ``partitionBy`` -- or one partitioned by a hot key -- sends
every row to one task.  The helpers here cut the ordered rows into buckets
that are a pure function of the row, count each bucket, and number rows within
buckets, adding the counts of the buckets before.  Only bucket counts are
summed in order, and their number is bounded by the bucket count, so the
result is exact, balanced and recomputes identically after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SAMPLE_ROWS = 20_000
#: Rows meant for one task after an exchange.
TASK_ROWS = 1 << 17


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one task each, which gets about TASK_ROWS of the ``rows`` at most.

    The number of shuffle partitions is a setting of the session, so with it alone a
    task's memory would grow with the table.
    """
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def _sort_key(order: list[tuple[str, bool]]) -> Column:
    """A struct that sorts ascending in the requested order.

    Descending parts must be numeric; they are negated.
    """
    parts = []
    for i, (name, ascending) in enumerate(order):
        c = F.col(name)
        parts.append((c if ascending else -c).alias(f"k{i}"))
    return F.struct(*parts)


def _bucket_bounds(df: DataFrame, key: Column, buckets: int, sample_rows: int, seed: int):
    """Sample sort keys and cut them into ``buckets`` balanced ranges.

    Returns at most ``buckets - 1`` boundary structs; only this bounded sample
    reaches the driver.
    """
    total = df.count()
    if total == 0 or buckets <= 1:
        return []
    fraction = min(1.0, sample_rows / total)
    rows = [r[0] for r in df.select(key.alias("_k")).sample(False, fraction, seed).collect()]
    if not rows:
        return []
    rows.sort(key=lambda r: tuple((v is None, v) for v in r))
    step = max(1, len(rows) // buckets)
    bounds = []
    for i in range(step, len(rows), step):
        b = rows[i]
        if not bounds or b != bounds[-1]:
            bounds.append(b)
    return bounds[: buckets - 1]


def _bucket_of(key: Column, bounds, key_types) -> Column:
    """Index of the range a key falls in: the number of boundaries below it."""
    if not bounds:
        return F.lit(0)
    literals = []
    for b in bounds:
        fields = [F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(b, key_types))]
        literals.append(F.struct(*fields))
    arr = F.array(*literals)
    return F.size(F.filter(arr, lambda bound: bound <= key))


def global_rank(df: DataFrame, order: list[tuple[str, bool]], name: str = "rank",
                buckets: int | None = None, sample_rows: int = DEFAULT_SAMPLE_ROWS,
                seed: int = 17) -> DataFrame:
    """Add ``name``: the 1-based position of each row in a total order.

    ``order`` lists (column, ascending) pairs and must break all ties (end it
    with a unique key); NULL order values are not supported.  The input is
    evaluated three times (count, sample, result), so pass a small aggregate
    or persist it first.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    key = _sort_key(order)
    keyed = df.withColumn("_rank_key", key)
    key_types = [f.dataType.simpleString() for f in keyed.schema["_rank_key"].dataType.fields]
    bounds = _bucket_bounds(keyed, F.col("_rank_key"), buckets, sample_rows, seed)
    bucketed = keyed.withColumn("_rank_bucket", _bucket_of(F.col("_rank_key"), bounds, key_types))
    counts = bucketed.groupBy("_rank_bucket").agg(F.count(F.lit(1)).alias("_rank_n"))
    # At most len(bounds) + 1 rows: a proven bound, so broadcasting is safe.
    offsets = counts.select(
        "_rank_bucket",
        F.coalesce(F.sum("_rank_n").over(
            Window.orderBy("_rank_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_rank_offset"))
    within = Window.partitionBy("_rank_bucket").orderBy("_rank_key")
    return (bucketed.join(F.broadcast(offsets), "_rank_bucket")
            .withColumn(name, (F.col("_rank_offset") + F.row_number().over(within)).cast("int"))
            .drop("_rank_key", "_rank_bucket", "_rank_offset"))


def running_count(df: DataFrame, keys: list[str], order_col: str, name: str,
                  bucket_width: int = 1 << 20, counts_from: DataFrame | None = None) -> DataFrame:
    """Add ``name``: rows with the same ``keys`` and a smaller ``order_col``.

    ``order_col`` is an integer that is unique per row (a click sequence or
    id).  Rows are cut into ranges of ``bucket_width`` order values, so one
    hot key (an ip with a third of the log) is spread over many tasks: each
    (keys, range) group is numbered locally and shifted by the counts of the
    same keys in earlier ranges.  Rows with a NULL key get NULL.

    The range counts are taken from ``counts_from`` when given (a table with
    the same rows, such as the one ``df`` was derived from by adding columns),
    so ``df`` itself is read once.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("long")
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    source = counts_from if counts_from is not None else df
    counts = (source.where(not_null).groupBy(*keys, bucket.alias("_rc_bucket"))
              .agg(F.count(F.lit(1)).alias("_rc_n")))
    # Per key the ranges are few (log size / bucket_width), so this window is
    # small even for the hottest key.
    earlier = Window.partitionBy(*keys).orderBy("_rc_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_rc_bucket",
                            F.coalesce(F.sum("_rc_n").over(earlier), F.lit(0)).alias("_rc_off"))
    within = Window.partitionBy(*keys, "_rc_bucket").orderBy(order_col)
    position = F.col("_rc_off") + F.row_number().over(within) - 1
    return (df.withColumn("_rc_bucket", bucket)
            .join(offsets, [*keys, "_rc_bucket"], "left")
            .withColumn(name, F.when(not_null, position).cast("long"))
            .drop("_rc_bucket", "_rc_off"))

"""Data-quality checks on the labelled click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_RANGE = 1 << 20


def late_clicks(clicks: DataFrame, order_col: str = "click_seq", time_col: str = "click_time",
                range_width: int = ORDER_RANGE) -> DataFrame:
    """Flag clicks whose time is earlier than the latest time of any earlier click.

    A running maximum over the whole log in file order.  The log is cut into
    ranges of ``range_width`` order values: each range takes its running
    maximum in its own task, and the maximum of all earlier ranges comes from
    a table with one row per range.
    """
    rng = F.floor(F.col(order_col) / F.lit(range_width)).cast("long")
    data = clicks.withColumn("_range", rng)
    per_range = data.groupBy("_range").agg(F.max(time_col).alias("_range_max"))
    # One row per range of a million clicks: small at any log size.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("_range", F.max("_range_max").over(earlier).alias("_before_range"))
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    latest_before = F.greatest(F.col("_before_range"), F.max(time_col).over(within))
    return (data.join(F.broadcast(offsets), "_range")
            .withColumn("is_late", F.coalesce(F.col(time_col) < latest_before, F.lit(False)))
            .drop("_range", "_before_range"))


CHECKS = ["rows", "clicks", "repeated_rows", "null_ip", "null_app", "null_device", "null_os",
          "null_channel", "null_click_time", "download_without_time", "time_without_download",
          "bad_label", "negative_delay", "out_of_order"]


def validate(log: DataFrame) -> DataFrame:
    """One row per check with the number of offending rows or clicks."""
    rows = log.agg(F.count(F.lit(1)).alias("rows"))
    clicks = late_clicks(log.dropDuplicates(["click_seq"]))
    flag = lambda cond: F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    c = clicks.agg(
        F.count(F.lit(1)).alias("clicks"),
        *[flag(F.col(k).isNull()).alias(f"null_{k}") for k in
          ("ip", "app", "device", "os", "channel", "click_time")],
        flag((F.col("is_attributed") == 1) & F.col("attributed_time").isNull()).alias("download_without_time"),
        flag(F.col("attributed_time").isNotNull() & ~(F.col("is_attributed") == 1)).alias("time_without_download"),
        flag(~F.col("is_attributed").isin(0, 1)).alias("bad_label"),
        flag(F.col("attributed_time") < F.col("click_time")).alias("negative_delay"),
        flag(F.col("is_late")).alias("out_of_order"),
    )
    both = rows.crossJoin(c).withColumn("repeated_rows", F.col("rows") - F.col("clicks"))
    stack = ", ".join(f"'{k}', CAST({k} AS BIGINT)" for k in CHECKS)
    return both.selectExpr(f"stack({len(CHECKS)}, {stack}) AS (check, count)")

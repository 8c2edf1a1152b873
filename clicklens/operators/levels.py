"""Levels of categorical model inputs, ranked by frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = ["app", "device", "os", "channel", "hour", "day"]


def categorical_levels(clicks: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """(column, value, click_count, rank) for every non-NULL level of each column.

    hour and day come from click_time.  rank orders levels by click_count
    descending, then value.  The window runs over levels of one column, a
    table bounded by the code domain, never over clicks.
    """
    parts = {"hour": F.hour("click_time"), "day": F.dayofmonth("click_time")}
    values = [F.struct(F.lit(c).alias("column"), (parts[c] if c in parts else F.col(c)).cast("long").alias("value"))
              for c in columns]
    long_form = clicks.select(F.explode(F.array(*values)).alias("p")).select("p.*").where(
        F.col("value").isNotNull())
    counts = long_form.groupBy("column", "value").agg(F.count(F.lit(1)).alias("click_count"))
    w = Window.partitionBy("column").orderBy(F.desc("click_count"), "value")
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))

"""The click tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLICK_LOG_SCHEMA = T.StructType([
    T.StructField("click_seq", T.LongType()),
    T.StructField("ip", T.LongType()),
    T.StructField("app", T.IntegerType()),
    T.StructField("device", T.IntegerType()),
    T.StructField("os", T.IntegerType()),
    T.StructField("channel", T.LongType()),
    T.StructField("click_time", T.TimestampNTZType()),
    T.StructField("attributed_time", T.TimestampNTZType()),
    T.StructField("is_attributed", T.IntegerType()),
])

TEST_CLICKS_SCHEMA = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("ip", T.LongType()),
    T.StructField("app", T.IntegerType()),
    T.StructField("device", T.IntegerType()),
    T.StructField("os", T.IntegerType()),
    T.StructField("channel", T.LongType()),
    T.StructField("click_time", T.TimestampNTZType()),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("click_seq", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "click_log": CLICK_LOG_SCHEMA,
    "test_clicks": TEST_CLICKS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
}

CODE_COLUMNS = ["ip", "app", "device", "os", "channel"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared schema.

    Declaring the schema skips footer inference and pins the column types;
    Catalyst still prunes columns and pushes filters into the scan.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))

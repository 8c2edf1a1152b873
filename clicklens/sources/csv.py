"""CSV staging: typed scans that pick columns by header name, inferred scans, and CSV output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header and return ``schema``'s columns, matched by name.

    Spark applies a declared CSV schema by position, which silently shifts
    values when a file orders its columns differently.  So every field is read
    as text under its header name, then selected by name and cast.  Empty
    fields become NULL; times are parsed as written, without a zone.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
           .csv(path))
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.to_timestamp_ntz(c, F.lit(TIME_FORMAT)).alias(field.name))
        else:
            cols.append(c.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring column types from the values."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
            .option("timestampNTZFormat", TIME_FORMAT).option("preferDate", False)
            .csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of CSV files, each with a header and no index column.

    NULL is written as an empty field and times as YYYY-MM-DD HH:MM:SS.
    """
    (df.write.mode(mode).option("header", True).option("nullValue", "")
     .option("timestampNTZFormat", TIME_FORMAT).option("timestampFormat", TIME_FORMAT)
     .csv(path))

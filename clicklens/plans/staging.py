"""CSV staging of the click log and inferred reads of the delivered feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.session import new_output_dir
from clicklens.sources import feed
from clicklens.sources.csv import scan_csv_typed, write_csv
from clicklens.sources.tables import CLICK_LOG_SCHEMA, read_table

EXPORT_CLICKS_CSV_SQL = "SELECT * FROM click_log"


def export_clicks_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stage every row of the click log as CSV and return the folder read back by name."""
    path = output_dir or new_output_dir(spark, "click_log_csv")
    write_csv(read_table(spark, data_dir, "click_log"), path, mode="overwrite")
    return scan_csv_typed(spark, path, CLICK_LOG_SCHEMA)


#: Types tried for a column, narrowest first; text fits any value.
INFERRED_TYPES = ["int", "bigint", "double", "timestamp_ntz"]


def scan_feed_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the current labelled CSV files with column types inferred from their values.

    Each column gets the narrowest type that fits all its values in all files,
    text where none does; empty fields are missing values.  Lines with fewer
    fields than their header have missing values for the rest; fields beyond the
    header have no column.
    """
    lines = read_table(spark, data_dir, "feed_lines")
    records = feed.records(lines, feed.deliveries(lines)).where(
        F.col("is_current") & F.col("layout").isin(*feed.LABELLED_LAYOUTS))
    values = records.select(*[F.nullif(F.col(f"f_{name}"), F.lit("")).alias(name) for name in feed.LABELLED])
    fits = values.agg(*[F.coalesce(F.every(F.col(name).isNull() | F.col(name).try_cast(kind).isNotNull()), F.lit(False))
                        .alias(f"{name} {kind}") for name in feed.LABELLED for kind in INFERRED_TYPES]).first()
    kinds = {name: next((k for k in INFERRED_TYPES if fits[f"{name} {k}"]), "string") for name in feed.LABELLED}
    return values.select(*[F.col(name).cast(kind).alias(name) for name, kind in kinds.items()])

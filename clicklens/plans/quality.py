"""Data-quality report of the labelled click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators.quality import CHECKS, validate
from clicklens.sources.tables import read_table

_CHECK_SQL = {
    "rows": "(SELECT count(*) FROM click_log)",
    "clicks": "(SELECT count(*) FROM c)",
    "repeated_rows": "(SELECT count(*) FROM click_log) - (SELECT count(*) FROM c)",
    "download_without_time": "(SELECT count(*) FROM c WHERE is_attributed = 1 AND attributed_time IS NULL)",
    "time_without_download": ("(SELECT count(*) FROM c WHERE attributed_time IS NOT NULL "
                              "AND is_attributed IS DISTINCT FROM 1)"),
    "bad_label": "(SELECT count(*) FROM c WHERE is_attributed NOT IN (0, 1))",
    "negative_delay": "(SELECT count(*) FROM c WHERE attributed_time < click_time)",
    "out_of_order": "(SELECT count(*) FROM o WHERE click_time < prev_max)",
}
for _k in ("ip", "app", "device", "os", "channel", "click_time"):
    _CHECK_SQL[f"null_{_k}"] = f"(SELECT count(*) FROM c WHERE {_k} IS NULL)"

VALIDATE_CLICK_LOG_SQL = """WITH c AS (SELECT DISTINCT * FROM click_log),
o AS (SELECT click_time, max(click_time) OVER (ORDER BY click_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS prev_max FROM c)
""" + "\nUNION ALL\n".join(f"SELECT '{k}' AS check, CAST({_CHECK_SQL[k]} AS BIGINT) AS count" for k in CHECKS)


def validate_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of repeated records, missing values, label and time problems and late rows."""
    return validate(read_table(spark, data_dir, "click_log"))

"""The raw CSV feed: delivered files stored one line per row in ``feed_lines``.

A delivery is (file_name, received_at).  Line 1 is a header naming the
columns; later lines are records.  A later delivery of a file name is a full
corrected copy that replaces the earlier one.  Parsing, validation and the
choice of the current copy are column expressions plus one small aggregate per
delivery, so the lines are never grouped by file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The three delivered layouts, as header column lists.
LABELLED = ["ip", "app", "device", "os", "channel", "click_time", "attributed_time", "is_attributed"]
LABELLED_SWAPPED = ["ip", "app", "device", "os", "channel", "click_time", "is_attributed", "attributed_time"]
UNLABELLED = ["click_id", "ip", "app", "device", "os", "channel", "click_time"]
LAYOUTS = {
    "labelled": LABELLED,
    "labelled_swapped": LABELLED_SWAPPED,
    "unlabelled": UNLABELLED,
}
LABELLED_LAYOUTS = ["labelled", "labelled_swapped"]

MAX_BIGINT = 2 ** 63 - 1
MAX_UINT16 = 65535
MAX_UINT32 = 4294967295
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"

# Rejection reasons, in the order the checks are applied.
REASONS = ["unknown_layout", "field_count", "bad_click_id", "bad_ip", "bad_code", "bad_label", "bad_time"]


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\\r\\z", "")


def split_fields(text: Column) -> Column:
    """Comma-separated fields, each trimmed of spaces."""
    return F.transform(F.split(text, ",", -1), lambda f: F.trim(f))


def _digits_at_most(f: Column, limit: int) -> Column:
    """True when ``f`` is a run of digits whose value is at most ``limit``."""
    significant = F.regexp_replace(f, "^0+(?=.)", "")
    fits = (F.length(significant) < len(str(limit))) | (
        (F.length(significant) == len(str(limit))) & (significant <= F.lit(str(limit))))
    return f.rlike(r"^[0-9]+\z") & fits


def _optional_digits(f: Column, limit: int) -> Column:
    return (f == "") | _digits_at_most(f, limit)


def parse_time(f: Column) -> Column:
    """A real calendar time written YYYY-MM-DD HH:MM:SS, else NULL."""
    part = lambda i: F.regexp_extract(f, TIME_PATTERN, i).cast("int")
    shaped = f.rlike(TIME_PATTERN)
    return F.when(shaped, F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)))


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: layout, header width, line counts and currency.

    The per-file window runs over deliveries, a few per file name.
    """
    clean = strip_cr(F.col("line"))
    header = F.max(F.when(F.col("line_no") == 1, clean))
    agg = lines.groupBy("file_name", "received_at").agg(
        header.alias("header"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when((F.col("line_no") > 1) & (F.trim(clean) == ""), 1).otherwise(0)).cast("long").alias("blank"),
    )
    fields = split_fields(F.col("header"))
    layout = F.lit("unknown")
    for name, cols in reversed(list(LAYOUTS.items())):
        layout = F.when(fields == F.array(*[F.lit(c) for c in cols]), F.lit(name)).otherwise(layout)
    latest = Window.partitionBy("file_name")
    return (agg.withColumn("layout", F.when(F.col("header").isNull(), "unknown").otherwise(layout))
            .withColumn("header_fields", fields)
            .withColumn("is_current", F.col("received_at") == F.max("received_at").over(latest)))


FIELD_NAMES = ["click_id", "ip", "app", "device", "os", "channel", "click_time", "attributed_time",
               "is_attributed"]


def records(lines: DataFrame, delivery_info: DataFrame) -> DataFrame:
    """Non-blank record lines with their delivery's layout and their fields by header name.

    Each named field (``f_<name>``, NULL when the layout lacks it) and each
    parsed time is computed once into its own column, so the validation rules
    and the typed output read columns instead of repeating the lookups.
    """
    clean = strip_cr(F.col("line"))
    recs = (lines.where((F.col("line_no") > 1) & (F.trim(clean) != ""))
            .withColumn("fields", split_fields(clean)))
    info = delivery_info.select("file_name", "received_at", "layout", "header_fields", "is_current")
    joined = recs.join(info, ["file_name", "received_at"])
    named = joined.select("*", *[_lookup(n).alias(f"f_{n}") for n in FIELD_NAMES])
    return named.select("*", parse_time(F.col("f_click_time")).alias("t_click_time"),
                        parse_time(F.col("f_attributed_time")).alias("t_attributed_time"))


def _lookup(name: str) -> Column:
    pos = F.array_position(F.col("header_fields"), name)
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def _field(name: str) -> Column:
    return F.col(f"f_{name}")


def rejection_reason() -> Column:
    """The first rule a record breaks, or NULL for a valid record."""
    is_unlabelled = F.col("layout") == "unlabelled"
    is_labelled = F.col("layout").isin(*LABELLED_LAYOUTS)
    code_ok = (_optional_digits(_field("app"), MAX_UINT16) & _optional_digits(_field("device"), MAX_UINT16)
               & _optional_digits(_field("os"), MAX_UINT16) & _optional_digits(_field("channel"), MAX_UINT32))
    click_time_ok = F.col("t_click_time").isNotNull()
    attributed_ok = (_field("attributed_time") == "") | F.col("t_attributed_time").isNotNull()
    time_ok = F.when(is_labelled, click_time_ok & attributed_ok).otherwise(click_time_ok)
    label_ok = F.when(is_labelled, _field("is_attributed").isin("0", "1")).otherwise(F.lit(True))
    click_id_ok = F.when(is_unlabelled, _digits_at_most(_field("click_id"), MAX_BIGINT)).otherwise(F.lit(True))
    return (F.when(F.col("layout") == "unknown", "unknown_layout")
            .when(F.size("fields") != F.size("header_fields"), "field_count")
            .when(~click_id_ok, "bad_click_id")
            .when(~_optional_digits(_field("ip"), MAX_BIGINT), "bad_ip")
            .when(~code_ok, "bad_code")
            .when(~label_ok, "bad_label")
            .when(~time_ok, "bad_time"))


def _typed(name: str, dtype: str) -> Column:
    f = _field(name)
    return F.when(f != "", f.cast(dtype))


def typed_labelled(valid: DataFrame, *more: str) -> DataFrame:
    return valid.select(
        *more, "file_name", "line_no",
        _typed("ip", "long").alias("ip"), _typed("app", "int").alias("app"),
        _typed("device", "int").alias("device"), _typed("os", "int").alias("os"),
        _typed("channel", "long").alias("channel"),
        F.col("t_click_time").alias("click_time"),
        F.col("t_attributed_time").alias("attributed_time"),
        _field("is_attributed").cast("int").alias("is_attributed"))


def typed_unlabelled(valid: DataFrame, *more: str) -> DataFrame:
    return valid.select(
        *more, "file_name", "line_no",
        _field("click_id").cast("long").alias("click_id"),
        _typed("ip", "long").alias("ip"), _typed("app", "int").alias("app"),
        _typed("device", "int").alias("device"), _typed("os", "int").alias("os"),
        _typed("channel", "long").alias("channel"),
        F.col("t_click_time").alias("click_time"))


def checked_records(lines: DataFrame) -> DataFrame:
    """Every non-blank record of every delivery with its rejection reason."""
    info = deliveries(lines)
    return records(lines, info).withColumn("reason", rejection_reason())


def current_checked(lines: DataFrame) -> DataFrame:
    """Checked records of the current delivery of each file."""
    return checked_records(lines).where(F.col("is_current"))


def valid_from(checked: DataFrame, labelled: bool = True, *more: str) -> DataFrame:
    """Typed valid records of one layout family from checked records, after the columns named in ``more``."""
    recs = checked.where(F.col("reason").isNull())
    if labelled:
        return typed_labelled(recs.where(F.col("layout").isin(*LABELLED_LAYOUTS)), *more)
    return typed_unlabelled(recs.where(F.col("layout") == "unlabelled"), *more)


def rejected_from(checked: DataFrame) -> DataFrame:
    """Rejected records with the first rule they break, from checked records."""
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def ingest(lines: DataFrame, labelled: bool = True) -> DataFrame:
    """Typed valid records of the current delivery of each file."""
    return valid_from(current_checked(lines), labelled)


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected records of the current deliveries with the first rule they break."""
    return rejected_from(current_checked(lines))


def delivery_audit(lines: DataFrame) -> DataFrame:
    """Layout, line counts, valid and rejected records and currency per delivery."""
    info = deliveries(lines)
    checked = records(lines, info).withColumn("reason", rejection_reason())
    counts = checked.groupBy("file_name", "received_at").agg(
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("long").alias("valid"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("long").alias("rejected"))
    return (info.join(counts, ["file_name", "received_at"], "left")
            .select("file_name", "received_at", "layout", F.col("lines").cast("long"), "blank",
                    F.coalesce("valid", F.lit(0)).cast("long").alias("valid"),
                    F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
                    "is_current"))

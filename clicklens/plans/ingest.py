"""Feed ingest jobs: typed clicks, quarantine and delivery accounting.

The SQL constants restate the feed rules over a view ``feed_lines``.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from clicklens.session import new_output_dir, write_table
from clicklens.sources import feed
from clicklens.sources.tables import read_table


def _list(cols):
    return "[" + ", ".join(f"'{c}'" for c in cols) + "]"


def _digits(x: str, limit: int) -> str:
    sig = f"(CASE WHEN ltrim({x}, '0') = '' THEN '0' ELSE ltrim({x}, '0') END)"
    n = len(str(limit))
    return (f"(regexp_full_match({x}, '[0-9]+') AND (length({sig}) < {n} OR "
            f"(length({sig}) = {n} AND {sig} <= '{limit}')))")


def _opt(x: str, limit: int) -> str:
    return f"({x} = '' OR {_digits(x, limit)})"


def _time(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END")


def _fld(name: str) -> str:
    return f"(CASE WHEN list_position(hf, '{name}') > 0 THEN f[list_position(hf, '{name}')] END)"


_FEED = f"""WITH l AS (SELECT *, regexp_replace(line, '\\r$', '') AS clean FROM feed_lines),
d AS (SELECT file_name, received_at, max(CASE WHEN line_no = 1 THEN clean END) AS header, count(*) AS lines,
             count(*) FILTER (WHERE line_no > 1 AND trim(clean) = '') AS blank
      FROM l GROUP BY file_name, received_at),
d2 AS (SELECT *, list_transform(string_split(header, ','), lambda x: trim(x)) AS hf,
              received_at = max(received_at) OVER (PARTITION BY file_name) AS is_current FROM d),
d3 AS (SELECT *, CASE WHEN hf = {_list(feed.LABELLED)} THEN 'labelled'
                      WHEN hf = {_list(feed.LABELLED_SWAPPED)} THEN 'labelled_swapped'
                      WHEN hf = {_list(feed.UNLABELLED)} THEN 'unlabelled' ELSE 'unknown' END AS layout FROM d2),
r AS (SELECT l.file_name, l.received_at, l.line_no, l.line, d3.hf, d3.layout, d3.is_current,
             list_transform(string_split(l.clean, ','), lambda x: trim(x)) AS f
      FROM l JOIN d3 USING (file_name, received_at) WHERE l.line_no > 1 AND trim(l.clean) <> ''),
v AS (SELECT *, CASE
    WHEN layout = 'unknown' THEN 'unknown_layout'
    WHEN len(f) <> len(hf) THEN 'field_count'
    WHEN layout = 'unlabelled' AND NOT {_digits(_fld('click_id'), feed.MAX_BIGINT)} THEN 'bad_click_id'
    WHEN NOT {_opt(_fld('ip'), feed.MAX_BIGINT)} THEN 'bad_ip'
    WHEN NOT ({_opt(_fld('app'), feed.MAX_UINT16)} AND {_opt(_fld('device'), feed.MAX_UINT16)}
              AND {_opt(_fld('os'), feed.MAX_UINT16)} AND {_opt(_fld('channel'), feed.MAX_UINT32)}) THEN 'bad_code'
    WHEN layout <> 'unlabelled' AND {_fld('is_attributed')} NOT IN ('0', '1') THEN 'bad_label'
    WHEN {_time(_fld('click_time'))} IS NULL THEN 'bad_time'
    WHEN layout <> 'unlabelled' AND NOT ({_fld('attributed_time')} = '' OR {_time(_fld('attributed_time'))} IS NOT NULL)
      THEN 'bad_time'
  END AS reason FROM r)
"""


def _typed(name: str, t: str) -> str:
    return f"CASE WHEN {_fld(name)} <> '' THEN CAST({_fld(name)} AS {t}) END AS {name}"


INGEST_LABELLED_FEED_SQL = _FEED + f"""SELECT file_name, line_no, {_typed('ip', 'BIGINT')}, {_typed('app', 'INTEGER')},
  {_typed('device', 'INTEGER')}, {_typed('os', 'INTEGER')}, {_typed('channel', 'BIGINT')},
  {_time(_fld('click_time'))} AS click_time, {_time(_fld('attributed_time'))} AS attributed_time,
  CAST({_fld('is_attributed')} AS INTEGER) AS is_attributed
FROM v WHERE is_current AND reason IS NULL AND layout IN ('labelled', 'labelled_swapped')"""

INGEST_UNLABELLED_FEED_SQL = _FEED + f"""SELECT file_name, line_no, CAST({_fld('click_id')} AS BIGINT) AS click_id,
  {_typed('ip', 'BIGINT')}, {_typed('app', 'INTEGER')}, {_typed('device', 'INTEGER')}, {_typed('os', 'INTEGER')},
  {_typed('channel', 'BIGINT')}, {_time(_fld('click_time'))} AS click_time
FROM v WHERE is_current AND reason IS NULL AND layout = 'unlabelled'"""

QUARANTINE_FEED_LINES_SQL = _FEED + """SELECT file_name, line_no, line, reason FROM v
WHERE is_current AND reason IS NOT NULL"""

FEED_DELIVERY_AUDIT_SQL = _FEED + """, c AS (SELECT file_name, received_at, count(*) FILTER (WHERE reason IS NULL) AS valid,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM v GROUP BY 1, 2)
SELECT file_name, received_at, layout, lines, blank, coalesce(valid, 0) AS valid,
       coalesce(rejected, 0) AS rejected, is_current
FROM d3 LEFT JOIN c USING (file_name, received_at)"""


def _run_dir(output_dir: str | None) -> str | None:
    """A new folder for this run below the given one."""
    return output_dir and f"{output_dir}/{uuid.uuid4().hex}"


def _write_clean_and_quarantine(spark: SparkSession, data_dir: str, out: str, labelled: bool) -> DataFrame:
    """Parse and check the current deliveries once; write the clean and the rejected records.

    The checked records are cached for the two writes (a lost block is
    recomputed from the lines, with the same result).
    """
    checked = feed.current_checked(read_table(spark, data_dir, "feed_lines")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feed.rejected_from(checked).write.parquet(f"{out}/quarantine")
        return write_table(feed.valid_from(checked, labelled), f"{out}/clicks")
    finally:
        checked.unpersist()


def ingest_labelled_feed(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the current labelled deliveries into typed clicks; write clicks and quarantine.

    Every run writes to a new folder below ``output_dir`` and leaves earlier ones
    alone, so a stopped run is simply run again; the streaming job keeps a
    checkpoint instead.
    """
    out = _run_dir(output_dir) or new_output_dir(spark, "labelled_feed")
    return _write_clean_and_quarantine(spark, data_dir, out, labelled=True)


def ingest_unlabelled_feed(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the current unlabelled deliveries (with click ids) into typed clicks to score."""
    out = _run_dir(output_dir) or new_output_dir(spark, "unlabelled_feed")
    return _write_clean_and_quarantine(spark, data_dir, out, labelled=False)


def quarantine_feed_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every rejected record of the current deliveries with the first rule it breaks."""
    lines = read_table(spark, data_dir, "feed_lines")
    out = output_dir or new_output_dir(spark, "feed_quarantine")
    return write_table(feed.quarantine(lines), out)


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line, valid and rejected counts per delivery, and whether it is current."""
    return feed.delivery_audit(read_table(spark, data_dir, "feed_lines"))

"""Plan shape: pruned scans, pushed filters, no Python in the reports, partition independence."""

import contextlib
import io
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from clicklens.operators import reports
from clicklens.operators.features import GROUP_FEATURES, group_stats, with_time_parts
from clicklens.plans import exploration, features, monitoring
from clicklens.plans.common import load_clicks
from clicklens.sources.csv import scan_csv_typed, write_csv
from clicklens.sources.tables import CLICK_LOG_SCHEMA


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [exploration.conversion_by_ip, exploration.clicks_by_ip, exploration.hourly_conversion,
                                 exploration.describe_columns, features.ip_nuniq_app, features.ip_seq,
                                 monitoring.auc_by_version])
def test_reports_stay_in_the_jvm(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf0001):
    clicks = load_clicks(spark, sf0001, F.col("ip").isNotNull())
    plan = _plan(reports.conversion_counts(clicks, "ip"))
    schemas = set(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
    assert schemas == {"click_seq:bigint,ip:bigint,is_attributed:int"}
    assert "IsNotNull(ip)" in plan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(exploration.conversion_by_ip(spark, sf0001).collect())
        b = sorted(features.ip_device_os_seq(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert a == sorted(exploration.conversion_by_ip(spark, sf0001).collect())
        assert b == sorted(features.ip_device_os_seq(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_only_the_finest_aggregates_are_joined_to_the_clicks(spark, sf0001):
    clicks = with_time_parts(spark.read.parquet(os.path.join(sf0001, "click_log.parquet")))
    by_keys = {}
    for name, (kind, keys, _) in GROUP_FEATURES.items():
        if kind != "seq":
            by_keys.setdefault(tuple(keys), []).append(name)
    stats = group_stats(clicks, by_keys)
    assert len(by_keys) == 9 and all(len(keys) == 3 for keys in stats) and len(stats) == 5
    assert sum(c in GROUP_FEATURES for table in stats.values() for c in table.columns) == 14


def test_csv_columns_are_picked_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="clicklens-csv-")
    path = os.path.join(folder, "swapped")
    rows = spark.createDataFrame(
        [(1, 7, 3, 1, 13, 100, "2024-01-01 01:30:00", "2024-01-01 01:31:00", 1),
         (2, None, 4, 2, 14, 101, "2024-01-01 02:00:00", None, 0)],
        "click_seq long, ip long, app int, device int, os int, channel long, click_time string, "
        "attributed_time string, is_attributed int")
    # The label comes before the download time in this file.
    swapped = rows.select("click_seq", "ip", "app", "device", "os", "channel", "click_time",
                          "is_attributed", "attributed_time")
    write_csv(swapped.repartition(2), path)
    back = scan_csv_typed(spark, path, CLICK_LOG_SCHEMA).orderBy("click_seq").collect()
    assert back[0]["is_attributed"] == 1 and back[0]["attributed_time"].minute == 31
    assert back[1]["ip"] is None and back[1]["attributed_time"] is None and back[1]["is_attributed"] == 0


def test_export_round_trip(spark, sf0001):
    from clicklens.plans.staging import export_clicks_csv
    out = export_clicks_csv(spark, sf0001)
    original = spark.read.parquet(os.path.join(sf0001, "click_log.parquet"))
    assert out.schema == CLICK_LOG_SCHEMA or [f.dataType for f in out.schema] == [f.dataType for f in CLICK_LOG_SCHEMA]
    assert out.exceptAll(original).count() == 0 and original.exceptAll(out).count() == 0

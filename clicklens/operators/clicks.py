"""The labelled click log as a set of clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicklens.operators.ranking import dealt


def distinct_clicks(log: DataFrame, key: str = "click_seq") -> DataFrame:
    """One row per click: the log can deliver a record twice as identical rows.

    Rows that share ``key`` are copies, so keeping any one of them is exact.
    The shuffle is on the click key, which is near-unique and therefore never
    skewed.  Copies are dropped after it only: an aggregate before it would hold
    nearly every click of a task's input, whose size grows with the log.
    """
    return dealt(log, log.count(), key).dropDuplicates([key])

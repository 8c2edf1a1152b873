"""Model inputs: base and full feature sets and the time split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators.features import BASE_INPUTS, FEATURE_NAMES

TRAIN_END = "2026-05-07 00:00:00"
HOLDOUT_END = "2026-05-08 00:00:00"
FULL_INPUTS = BASE_INPUTS + FEATURE_NAMES
# Trees reject NULL; -1 is a value no code, count or variance can take.
MISSING = -1


def fill_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(MISSING))) for c in columns})


def time_part(time_col: str = "click_time") -> Column:
    """``train`` for clicks before the last day, ``valid`` for those on it, else null."""
    end = lambda moment: F.lit(moment).cast("timestamp_ntz")
    return F.when(F.col(time_col) < end(TRAIN_END), "train").when(F.col(time_col) < end(HOLDOUT_END), "valid")


def time_split(df: DataFrame, time_col: str = "click_time") -> tuple[DataFrame, DataFrame]:
    """Training clicks before the last day, held-out clicks on the last day."""
    t = F.col(time_col)
    train = df.where(t < F.lit(TRAIN_END).cast("timestamp_ntz"))
    holdout = df.where((t >= F.lit(TRAIN_END).cast("timestamp_ntz")) & (t < F.lit(HOLDOUT_END).cast("timestamp_ntz")))
    return train, holdout

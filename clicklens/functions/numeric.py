"""Numeric helpers: exact small-integer variance and unsigned wrap-around."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wrap_unsigned(c: str | Column, bits: int) -> Column:
    """Value modulo 2**bits, as an unsigned integer of that width would store it.

    A narrowing cast raises under ANSI mode, so the wrap is an explicit ``pmod``.
    NULL stays NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    wrapped = F.pmod(col.cast("long"), F.lit(2 ** bits))
    return wrapped.cast("int") if bits < 32 else wrapped


def int_sample_variance(x: str | Column) -> Column:
    """Sample variance (divisor n - 1) of an integer column as one aggregate.

    Computed from the exact sums as (n*sum(x^2) - sum(x)^2) / (n*(n-1)): the
    numerator is exact in DECIMAL(38,0), so the single rounding to double
    happens at the end and the result does not depend on how rows were split
    across tasks.  NULL inputs are ignored; fewer than two values give NULL.
    """
    col = F.col(x) if isinstance(x, str) else x
    d = "decimal(38,0)"
    n = F.count(col).cast(d)
    sx = F.sum(col.cast("long")).cast(d)
    sxx = F.sum((col.cast("long") * col.cast("long")).cast("decimal(19,0)")).cast(d)
    numerator = (n * sxx - sx * sx).cast("double")
    denominator = (n * (n - F.lit(1))).cast("double")
    return F.when(F.count(col) >= 2, numerator / denominator)

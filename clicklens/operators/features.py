"""Group features: aggregates of a click's ip (and other keys) attached to every click.

Each feature is an aggregate over a key set, joined back to the clicks:

* ``nunique`` -- distinct non-NULL values of a column in the group;
* ``count``   -- clicks in the group;
* ``var``     -- sample variance of an integer time part (NULL below two values);
* ``mean``    -- mean of an integer time part;
* ``seq``     -- earlier clicks of the group in file order (a running count).

Plan choice.  A window partitioned by ip would send all clicks of the busiest
ip (a tenth of the log) to one task, and adaptive execution cannot split a
window.  So every feature is a grouped aggregate -- partial aggregation inside
each task shrinks a hot group to one row per task before the shuffle -- joined
back on its keys.  The join is a sort-merge join that adaptive execution
splits when one key is hot, or a broadcast when the measured aggregate is
small.  Features that share a key set share one aggregate, and an aggregate over few
keys is joined to one over more keys first, so only the finest ones are joined
to the clicks.  Running counts
use ``operators.ranking.running_count``, which spreads a hot key over ranges
of the click order.  Rows with a NULL key get NULL.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.numeric import int_sample_variance, wrap_unsigned
from clicklens.functions.time import add_time_parts
from clicklens.operators.ranking import running_count

# name -> (kind, group keys, measured column)
GROUP_FEATURES: "OrderedDict[str, tuple[str, list[str], str | None]]" = OrderedDict([
    ("ip_nuniq_channel", ("nunique", ["ip"], "channel")),
    ("ip_day_nuniq_hour", ("nunique", ["ip", "day"], "hour")),
    ("ip_nuniq_app", ("nunique", ["ip"], "app")),
    ("ip_app_nuniq_os", ("nunique", ["ip", "app"], "os")),
    ("ip_nuniq_device", ("nunique", ["ip"], "device")),
    ("app_nuniq_channel", ("nunique", ["app"], "channel")),
    ("ip_device_os_nuniq_app", ("nunique", ["ip", "device", "os"], "app")),
    ("ip_day_hour_count", ("count", ["ip", "day", "hour"], None)),
    ("ip_app_count", ("count", ["ip", "app"], None)),
    ("ip_app_os_count", ("count", ["ip", "app", "os"], None)),
    ("ip_day_channel_var_hour", ("var", ["ip", "day", "channel"], "hour")),
    ("ip_app_os_var_hour", ("var", ["ip", "app", "os"], "hour")),
    ("ip_app_channel_var_day", ("var", ["ip", "app", "channel"], "day")),
    ("ip_app_channel_mean_hour", ("mean", ["ip", "app", "channel"], "hour")),
    ("ip_device_os_seq", ("seq", ["ip", "device", "os"], None)),
    ("ip_seq", ("seq", ["ip"], None)),
])

FEATURE_NAMES = list(GROUP_FEATURES)
BASE_INPUTS = ["ip", "app", "device", "os", "channel", "hour", "day", "minute"]

# Width of the unsigned integer each count feature is stored in by the
# legacy model inputs; values wrap modulo 2**bits.
NARROW_BITS = OrderedDict([
    ("ip_nuniq_channel", 8), ("ip_day_nuniq_hour", 8), ("ip_nuniq_app", 8), ("ip_app_nuniq_os", 8),
    ("ip_nuniq_device", 16), ("ip_day_hour_count", 16), ("ip_app_count", 16), ("ip_app_os_count", 16),
    ("app_nuniq_channel", 32), ("ip_device_os_nuniq_app", 32), ("ip_device_os_seq", 32), ("ip_seq", 32),
])


def _aggregate(kind: str, column: str | None) -> Column:
    if kind == "nunique":
        return F.count_distinct(column).cast("long")
    if kind == "count":
        return F.count(F.lit(1)).cast("long")
    if kind == "var":
        return int_sample_variance(column)
    if kind == "mean":
        return F.avg(column)
    raise ValueError(kind)


def _not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def with_time_parts(clicks: DataFrame) -> DataFrame:
    """Clicks with hour, day and minute read from click_time."""
    return add_time_parts(clicks)


def join_stats(rows: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Attach group statistics by their keys, where a missing key equals a missing key."""
    stats = stats.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(stats, same, "left").drop(*[f"_{k}" for k in keys])


def group_stats(clicks: DataFrame, by_keys: dict[tuple[str, ...], list[str]]) -> dict[tuple[str, ...], DataFrame]:
    """Aggregates to join to the clicks, by their keys; each carries those over fewer keys.

    An aggregate that carries others keeps its groups with a missing key, since
    their clicks still have the features of the keys that are known.
    """
    order = sorted(by_keys, key=len)
    carrier = {keys: next((k for k in order if set(keys) < set(k)), None) for keys in order}
    stats = {}
    for keys in order:
        carried = [k for k in order if carrier[k] == keys]
        aggs = [_aggregate(GROUP_FEATURES[f][0], GROUP_FEATURES[f][2]).alias(f) for f in by_keys[keys]]
        if not carried:
            stats[keys] = clicks.where(_not_null(list(keys))).groupBy(*keys).agg(*aggs)
            continue
        known = _not_null(list(keys))
        own = clicks.groupBy(*keys).agg(*aggs).select(*keys, *[F.when(known, F.col(f)).alias(f) for f in by_keys[keys]])
        for k in carried:
            own = join_stats(own, stats[k], list(k))
        stats[keys] = own
    return {keys: stats[keys] for keys in order if carrier[keys] is None}


def add_group_features(clicks: DataFrame, names: list[str] | None = None,
                       order_col: str = "click_seq", kept: Callable[[DataFrame], DataFrame] = lambda stats: stats) -> DataFrame:
    """Add the named group features to ``clicks`` (which must carry hour and day).

    ``order_col`` defines file order for the running counts.  ``kept`` may write each
    aggregate before it is joined.
    """
    names = names or FEATURE_NAMES
    by_keys: "OrderedDict[tuple[str, ...], list[str]]" = OrderedDict()
    seqs = []
    for name in names:
        kind, keys, _ = GROUP_FEATURES[name]
        if kind == "seq":
            seqs.append(name)
        else:
            by_keys.setdefault(tuple(keys), []).append(name)
    out = clicks
    # Running counts first, while the rows are still narrow; their range
    # counts and every aggregate read ``clicks``, so the growing join is
    # never evaluated twice.
    for name in seqs:
        _, keys, _ = GROUP_FEATURES[name]
        out = running_count(out, keys, order_col, name, counts_from=clicks)
    for keys, stats in group_stats(clicks, by_keys).items():
        out = join_stats(out, kept(stats), list(keys))
    return out


def narrow_counts(features: DataFrame, key: str = "click_seq") -> DataFrame:
    """Count features wrapped to the unsigned widths the legacy model inputs use."""
    return features.select(key, *[wrap_unsigned(n, bits).alias(n) for n, bits in NARROW_BITS.items()])

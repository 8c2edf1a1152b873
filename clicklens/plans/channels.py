"""Screening of publisher channels: downloads that follow clicks too fast or too slowly, and users in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import delay_seconds
from clicklens.operators.history import SUM, range_width, running_before
from clicklens.plans.common import load_clicks
from clicklens.plans.screening import USER
from clicklens.session import new_output_dir, write_table
from clicklens.sources.tables import read_table

#: Ranks below the first count as fast, above the second as slow.
FAST, SLOW = 0.05, 0.95

CHANNEL_DELAY_RANKS_SQL = """WITH d AS (SELECT DISTINCT click_seq, channel, app, epoch(attributed_time) - epoch(click_time) AS delay FROM click_log
  WHERE is_attributed = 1 AND channel IS NOT NULL AND app IS NOT NULL AND click_time IS NOT NULL AND attributed_time IS NOT NULL),
r AS (SELECT d.click_seq, any_value(d.channel) AS channel,
        (count(*) FILTER (o.delay < d.delay) + (count(*) FILTER (o.delay = d.delay) + 1) / 2) / (count(*) + 1) AS rank
      FROM d JOIN d o ON o.app = d.app AND o.channel <> d.channel GROUP BY d.click_seq)
SELECT channel, count(*) AS downloads, avg(rank) AS mean_rank, avg(CAST(rank < 0.05::DOUBLE AS INTEGER)) AS fast_share,
       avg(CAST(rank > 0.95::DOUBLE AS INTEGER)) AS slow_share FROM r GROUP BY channel"""


def delay_ranks(clicks: DataFrame, work_dir: str, width: int | None = None) -> DataFrame:
    """Rank each download's delay among the same app's downloads through other channels; summarise per channel.

    The downloads below a delay are those of the whole app less the channel's own, so two running
    sums over counted delays replace a comparison of downloads.  ``width`` is the range of
    delays, in seconds, that one task sums up.
    """
    needed = " AND ".join(f"{c} IS NOT NULL" for c in ("channel", "app", "click_time", "attributed_time"))
    own = write_table(clicks.where(f"is_attributed = 1 AND {needed}")
                      .groupBy("app", "channel", delay_seconds("click_time", "attributed_time").alias("at"))
                      .agg(F.count(F.lit(1)).alias("n")).withColumn("tie", F.lit(0)), f"{work_dir}/delays")
    width = width or range_width(own)
    app = own.groupBy("app", "at", "tie").agg(F.sum("n").alias("app_n"))
    below_own = running_before(own, ["app", "channel"], {"own_less": (SUM, "n")}, width).drop("tie")
    below_app = running_before(app, ["app"], {"app_less": (SUM, "app_n")}, width).drop("tie")
    size = own.groupBy("app", "channel").agg(F.sum("n").alias("own_all")) \
        .join(own.groupBy("app").agg(F.sum("n").alias("app_all")), "app").where("app_all > own_all")
    less = F.coalesce("app_less", F.lit(0)) - F.coalesce("own_less", F.lit(0))
    equal = F.col("app_n") - F.col("n") + 1
    rank = (2 * less + equal) / (2 * (F.col("app_all") - F.col("own_all") + 1))
    ranked = below_own.join(below_app, ["app", "at"]).join(size, ["app", "channel"]).select("channel", "n", rank.alias("rank"))
    share = lambda value: F.sum(F.col("n") * value) / F.sum("n")
    return ranked.groupBy("channel").agg(
        F.sum("n").alias("downloads"), share(F.col("rank")).alias("mean_rank"),
        share((F.col("rank") < FAST).cast("int")).alias("fast_share"), share((F.col("rank") > SLOW).cast("int")).alias("slow_share"))


def channel_delay_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels whose downloads follow clicks suspiciously fast (hijacked credit) or slowly (flooding with clicks)."""
    return delay_ranks(load_clicks(spark, data_dir, F.col("is_attributed") == 1), new_output_dir(spark, "delay_ranks"))


CHANNEL_SHARED_USERS_SQL = """WITH u AS (SELECT DISTINCT ip, device, os, channel FROM click_log
  WHERE ip IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL AND channel IS NOT NULL),
k AS (SELECT *, count(*) OVER (PARTITION BY ip, device, os) AS k FROM u),
n AS (SELECT channel, count(*) AS users FROM u GROUP BY channel),
p AS (SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared_users, sum(1 / (a.k - 1)) AS weight
      FROM k a JOIN k b ON a.ip = b.ip AND a.device = b.device AND a.os = b.os AND a.channel < b.channel GROUP BY 1, 2)
SELECT channel_a, channel_b, a.users AS users_a, b.users AS users_b, shared_users, weight
FROM p JOIN n a ON a.channel = channel_a JOIN n b ON b.channel = channel_b"""


def shared_users(clicks: DataFrame, work_dir: str) -> DataFrame:
    """Pairs of channels with users in common; a user seen on k channels weighs 1 / (k - 1) in each pair.

    Users with the same channels are counted first, as most have one of few sets.  A set's
    pairs are made one channel at a time and added up in the same task, so at most one row for each
    two channels leaves a task.
    """
    usable = clicks.where(" AND ".join(f"{c} IS NOT NULL" for c in (*USER, "channel")))
    sets = write_table(usable.groupBy(*USER).agg(F.array_sort(F.collect_set("channel")).alias("channels"))
                       .groupBy("channels").agg(F.count(F.lit(1)).alias("users")), f"{work_dir}/channel_sets")
    users = sets.select(F.explode("channels").alias("channel"), "users").groupBy("channel").agg(F.sum("users").alias("users"))
    k = F.size("channels")
    first = sets.where(k > 1).select("users", "channels", F.posexplode("channels").alias("at", "channel_a"))
    pairs = first.select("users", (F.col("users") / (k - 1)).alias("weight"), "channel_a",
                         F.explode(F.slice("channels", F.col("at") + 2, k)).alias("channel_b")) \
        .groupBy("channel_a", "channel_b").agg(F.sum("users").alias("shared_users"), F.sum("weight").alias("weight"))
    return pairs.join(users.select(F.col("channel").alias("channel_a"), F.col("users").alias("users_a")), "channel_a") \
        .join(users.select(F.col("channel").alias("channel_b"), F.col("users").alias("users_b")), "channel_b") \
        .select("channel_a", "channel_b", "users_a", "users_b", "shared_users", "weight")


def channel_shared_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher channels that send clicks from the same users, a sign of resold or farmed traffic."""
    return shared_users(read_table(spark, data_dir, "click_log"), new_output_dir(spark, "shared_users"))

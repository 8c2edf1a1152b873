"""Document quality from the text and from the company it keeps.

Boosted trees over statistics of the text give each document's own chance of being
good.  Hierarchical empirical Bayes adds what is known of its host and of the path
on that host: a host's share of good documents is drawn towards the global share,
and a path's towards its host's, the more so the fewer documents there are.  A document is
left out of the shares that judge it, so its own evidence counts once.
"""

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.models.trees import BoostSettings, fit_boosted
from clicklens.session import new_output_dir

#: At most about this many labelled documents are used to fit the trees.
MAX_LABELLED = 20_000
SETTINGS = BoostSettings(rounds=60, depth=3, learning_rate=0.2, l2=5.0, min_rows=10, seed=1)
FEATURES = ["log_words", "word_length", "symbols", "upper_case", "digits", "stops", "distinct_words", "repeated_pairs",
            "repeated_lines"]
_SYMBOLS = re.compile(r"[#*$%&|<>{}\[\]=~^@!?_\\/+]+")


def text_features(text: str | None) -> list[float]:
    """The values of FEATURES; zeros for a text without words."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, chars = len(words), sum(map(len, words))
    lines = [line for line in text.split("\n") if line.strip()]
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    upper, digits = ((raw >= 65) & (raw <= 90)).sum(), ((raw >= 48) & (raw <= 57)).sum()
    return [float(np.log(n)), chars / n, sum(map(len, _SYMBOLS.findall(text))) / chars, upper / chars, digits / chars,
            (text.count(".") + text.count(",")) / n, len(set(words)) / n ** 0.9,
            1 - len(set(zip(words, words[1:]))) / max(n - 1, 1), 1 - len(set(lines)) / len(lines)]


def _log_odds(share: Column) -> Column:
    bounded = F.greatest(F.least(share, F.lit(1 - 1e-4)), F.lit(1e-4))
    return F.log(bounded / (1 - bounded))


def _strength(groups: DataFrame, centre: Column) -> float:
    """How many documents the prior counts for, by the method of moments.

    It is the smaller the more the groups' shares differ beyond chance.
    """
    row = groups.where("n >= 2").select(F.col("n"), (F.col("good") / F.col("n")).alias("share"), centre.alias("centre")).agg(
        F.sum(F.col("n") * (F.col("share") - F.col("centre")) ** 2).alias("between"), F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("groups"), F.avg(F.col("centre") * (1 - F.col("centre"))).alias("chance")).first()
    if not row["groups"] or not row["chance"]:
        return 10.0
    spread = max((row["between"] - row["groups"] * row["chance"]) / row["n"], 1e-6)
    return float(min(max(row["chance"] / spread - 1, 1.0), 1e6))


def score_quality(docs: DataFrame, labels: DataFrame, host: str, path: str, doc_id: str = "doc_id",
                  text: str = "text", label: str = "quality") -> DataFrame:
    """(doc_id, own_chance, host_share, path_share, quality, kept) for each row of ``docs``.

    ``labels`` has a doc_id and a 0/1 label for some documents; other labels are
    ignored, and of several for one document the largest counts.  Rows without
    a host or path share the group of unknown ones.  Without any labels every
    document has an even chance.
    """
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "site-quality")

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
                measured(text).alias("features")).write.parquet(f"{folder}/features")
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(label).alias("label"))
    rows = spark.read.parquet(f"{folder}/features").join(known, "doc_id", "left")

    labelled = rows.where("label is not null")
    total = labelled.count()
    share = min(1.0, MAX_LABELLED / max(total, 1))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < share * 1_000_000) \
        .select("doc_id", "features", "label").toPandas().sort_values("doc_id")
    model = None
    if sample["label"].nunique() == 2:
        model = fit_boosted(np.stack(sample["features"]), sample["label"].to_numpy(int), SETTINGS)

    @F.pandas_udf("double")
    def own_chance(features: pd.Series) -> pd.Series:
        if model is None or not len(features):
            return pd.Series(np.full(len(features), 0.5))
        return pd.Series(1 / (1 + np.exp(-model.score(np.stack(features)))))

    rows.select("doc_id", "host", "path", "label", own_chance("features").alias("own_chance")).write.parquet(f"{folder}/own")
    # A label says how good a document is; without one its own chance stands in.
    rows = spark.read.parquet(f"{folder}/own").withColumn("own", F.coalesce(F.col("label").cast("double"), "own_chance"))
    paths = rows.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("own").alias("good"))
    paths.write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = 0.5 if overall is None else float(overall)
    host_prior = _strength(hosts, F.lit(overall))

    def drawn_to(centre: Column, prior: float, group: str, left_out: int) -> Column:
        """The share of good ones among the others of a group, with ``prior`` documents' worth of the centre."""
        good = F.col(f"{group}good") - left_out * F.col("own") if left_out else F.col(f"{group}good")
        return (good + prior * centre) / (F.col(f"{group}n") - left_out + prior)

    paths = paths.join(hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good")), "host")
    path_prior = _strength(paths, drawn_to(F.lit(overall), host_prior, "host_", 0))
    rows = rows.join(paths, ["host", "path"]).withColumn("host_share", drawn_to(F.lit(overall), host_prior, "host_", 1)) \
        .withColumn("path_share", drawn_to(F.col("host_share"), path_prior, "", 1))
    odds = _log_odds(F.col("own_chance")) + _log_odds(F.col("path_share")) - _log_odds(F.lit(overall))
    return rows.withColumn("quality", 1 / (1 + F.exp(-odds))).select(
        "doc_id", "own_chance", "host_share", "path_share", "quality", (F.col("quality") >= 0.5).alias("kept"))

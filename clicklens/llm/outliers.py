"""Quality rules and robust outliers over document statistics, in DataFrame operations only.

Documents of one language and source are compared by a vector of statistics.  Its
location and scatter are minimum-covariance-determinant estimates: starting from
medians, each step refits them to the three quarters of the documents that lie
closest, which never raises the determinant.  Documents with a large Mahalanobis
distance are rejected.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.session import new_output_dir

#: Characters that separate words, as a pattern and as they are.
SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
STATISTICS = ["word_length", "symbol_rate", "repeated_lines", "repeated_words"]
#: Least standard deviation of each statistic: smaller differences do not matter.
FLOOR = [0.08, 0.15, 0.1, 0.12]
#: Share of a group that the estimates are fitted to.
CORE = 0.75


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_word_count(words: Column) -> Column:
    """Words inside runs of WINDOW words that occur twice or more in the text, the first included."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)),
                           lambda k: F.xxhash64(F.slice(hashes, k, WINDOW)))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        starts = let(placed, lambda s: F.filter(F.transform(s, lambda x, k: F.when(
            (F.get(s, k + 1)["h"] == x["h"]) | ((k > 0) & (F.get(s, k - 1)["h"] == x["h"])), x["k"])),
            lambda k: k.isNotNull()))
        lengths = let(F.sort_array(starts), lambda p: F.transform(
            p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)

    # Most texts repeat nothing, and then the windows need no sorting.
    return F.when(F.size(words) < WINDOW, 0).otherwise(let(
        let(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered(runs)))).cast("long")


def text_statistics(docs: DataFrame, text: str, *keep: Column) -> DataFrame:
    """Counts of each text; a null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    words = F.array_remove(F.split(body, SPACES), "")
    counted = docs.select(*keep, F.size(words).cast("long").alias("n_words"),
                          F.length(F.regexp_replace(body, SPACES, "")).cast("long").alias("word_chars"),
                          F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                          let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
                          let(words, repeated_word_count).alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def statistic_vector() -> dict[str, Column]:
    """The compared statistics.  Each is drawn towards its usual value in short texts, where it varies by chance."""
    n, chars = F.col("n_words"), F.col("word_chars")
    return {
        "word_length": F.log((chars + 5.5 * 100) / (n + 100)),
        "symbol_rate": F.log1p(100 * F.col("n_symbols") / (chars + 500)),
        "repeated_lines": F.log1p(20 * F.col("n_dup_lines") / (n + 200)),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / (n + 50)),
    }


def _factor(scatter: Callable[[int, int], Column]) -> dict[str, Column]:
    """Columns of the Cholesky factor of the scatter matrix with the floor added to its diagonal."""
    factor: dict[str, Column] = {}
    for i in range(len(STATISTICS)):
        for j in range(i + 1):
            rest = scatter(i, j) + F.lit(FLOOR[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            factor[f"l{i}{j}"] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}")
    return factor


def _with_factor(estimates: DataFrame, scatter: Callable[[int, int], Column]) -> DataFrame:
    for name, value in _factor(scatter).items():
        estimates = estimates.withColumn(name, value)
    return estimates.select("group", *[f"m{i}" for i in range(len(STATISTICS))],
                            *[f"l{i}{j}" for i in range(len(STATISTICS)) for j in range(i + 1)])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the Mahalanobis distance of each row to its group's estimate."""
    joined, solved = rows.join(estimates, "group", "left"), []
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        joined = joined.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
        solved.append(F.col(f"z{i}") ** 2)
    return joined.withColumn("distance", F.sqrt(sum(solved, F.lit(0.0)))).select(*rows.columns, "distance")


def robust_outliers(rows: DataFrame, keys: list[str], min_group: int = 200, steps: int = 4) -> DataFrame:
    """``rows`` (with the columns STATISTICS) and their distance from the core of their group.

    Groups are the values of ``keys``, nulls included; groups below ``min_group``
    rows are pooled by the first key, and where that is too small, all together.
    """
    spark, folder = rows.sparkSession, new_output_dir(rows.sparkSession, "outliers")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    names = [F.coalesce(F.col(k).cast("string"), F.lit("\0")) for k in keys]
    rows = rows.withColumns({"_first": names[0], "_all": F.concat_ws("\1", *names)})
    sizes = rows.groupBy("_first", "_all").agg(F.count(F.lit(1)).alias("n"))
    pooled = sizes.where(F.col("n") < min_group).groupBy("_first").agg(F.sum("n").alias("rest"))
    group = F.when(F.col("n") >= min_group, F.col("_all")).when(F.col("rest") >= min_group, F.col("_first")) \
        .otherwise(F.lit(""))
    named = sizes.join(pooled, "_first", "left").select("_all", group.alias("group"))
    rows = stored(rows.join(named, "_all").drop("_all", "_first"), "rows")

    size = range(len(STATISTICS))
    middle = rows.groupBy("group").agg(*[F.percentile_approx(s, 0.5).alias(f"m{i}") for i, s in enumerate(STATISTICS)])
    spread = rows.join(middle, "group").groupBy("group").agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in size],
        *[F.percentile_approx(F.abs(F.col(s) - F.col(f"m{i}")), 0.5).alias(f"d{i}") for i, s in enumerate(STATISTICS)])
    estimates = stored(_with_factor(spread, lambda i, j: (1.4826 * F.col(f"d{i}")) ** 2 if i == j else F.lit(0.0)), "start")
    for step in range(steps):
        near = _with_distance(rows, estimates)
        limit = near.groupBy("group").agg(F.percentile_approx("distance", CORE, 10_000).alias("limit"))
        core = near.join(limit, "group").where("distance <= limit").groupBy("group").agg(
            *[F.avg(s).alias(f"m{i}") for i, s in enumerate(STATISTICS)],
            *[F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c{i}{j}") for i in size for j in range(i + 1)])
        estimates = stored(_with_factor(core, lambda i, j: F.col(f"c{i}{j}")), f"step{step}")
    return _with_distance(rows, estimates).drop("group")


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    source: str = "source", max_distance: float = 6.0) -> DataFrame:
    """Statistics of each document, whether it fails the base rules, its distance, and whether it is kept.

    The estimates come from the documents that pass the base rules.
    """
    counted = text_statistics(docs, text, F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"),
                              F.col(source).alias("source"))
    folder = new_output_dir(docs.sparkSession, "statistics")
    counted.withColumns(statistic_vector()).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    passed = robust_outliers(rows.where("not base_failed"), ["lang", "source"])
    failed = rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return passed.unionByName(failed).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True)))

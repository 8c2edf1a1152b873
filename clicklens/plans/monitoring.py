"""Monitoring of the deployed scoring models against observed downloads.

``model_scores`` holds download probabilities from scoring models; a record
may be re-sent under a new id.  Labels come from ``click_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import add_time_parts
from clicklens.operators import roc
from clicklens.operators.calibration import calibrate
from clicklens.operators.paired_auc import compare
from clicklens.operators.ranking import dealt
from clicklens.plans.common import load_clicks
from clicklens.session import new_output_dir, write_table
from clicklens.sources.tables import read_table


def given_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score records that hold a score, those of a click together in a task of bounded size."""
    scores = read_table(spark, data_dir, "model_scores").where("score IS NOT NULL")
    return dealt(scores, scores.count(), "click_seq")


def scored_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_version, click_seq, score, label, click_time): each pair once.

    Failed (NULL) scores are dropped first, so a re-sent record that did get a
    score still counts.  Copies of a pair agree in score; the maximum makes the
    choice deterministic should they not.
    """
    scores = (given_scores(spark, data_dir)
              .groupBy("model_version", "click_seq").agg(F.max("score").alias("score")))
    labels = load_clicks(spark, data_dir).select(
        "click_seq", F.col("is_attributed").alias("label"), "click_time")
    return scores.join(labels, "click_seq")


_SCORED = """WITH s AS (SELECT model_version, click_seq, max(score) AS score FROM model_scores
           WHERE score IS NOT NULL GROUP BY model_version, click_seq),
c AS (SELECT DISTINCT click_seq, is_attributed, click_time FROM click_log),
j AS (SELECT s.model_version, s.click_seq, s.score, c.is_attributed AS label, c.click_time
      FROM s JOIN c USING (click_seq) WHERE s.score IS NOT NULL)
"""


def _auc_sql(groups: str) -> str:
    return _SCORED + f""", g AS (SELECT {groups}, score, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label IS DISTINCT FROM 1) AS neg FROM j GROUP BY {groups}, score),
a AS (SELECT *, sum(pos) OVER (PARTITION BY {groups} ORDER BY score DESC) - pos AS above FROM g)
SELECT {groups}, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
    CAST(sum(CAST(neg AS HUGEINT) * (2 * above + pos)) AS DOUBLE)
    / CAST(2 * CAST(sum(pos) AS HUGEINT) * sum(neg) AS DOUBLE) END AS auc
FROM a GROUP BY {groups}"""


AUC_BY_VERSION_SQL = _auc_sql("model_version")

MODEL_AUC_BY_DAY_SQL = ("WITH x AS (" + _auc_sql("model_version, click_date").replace(
    "FROM s JOIN c USING (click_seq) WHERE s.score IS NOT NULL",
    "FROM s JOIN c USING (click_seq) WHERE s.score IS NOT NULL AND c.click_time IS NOT NULL").replace(
    "s.score, c.is_attributed AS label, c.click_time",
    "s.score, c.is_attributed AS label, CAST(c.click_time AS DATE) AS click_date")
    + ")\nSELECT model_version, click_date, positives + negatives AS scored, positives, auc FROM x")


def auc_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each deployed scoring model, with its download and other counts."""
    return roc.auc(scored_clicks(spark, data_dir), ["model_version"])


def model_auc_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each scoring model per click date, to spot drift between days."""
    scored = (scored_clicks(spark, data_dir).where(F.col("click_time").isNotNull())
              .withColumn("click_date", F.to_date("click_time")))
    a = roc.auc(scored, ["model_version", "click_date"])
    return a.select("model_version", "click_date",
                    (F.col("positives") + F.col("negatives")).alias("scored"), "positives", "auc")


ROC_CURVE_BY_VERSION_SQL = _SCORED + """, g AS (SELECT model_version, score, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label IS DISTINCT FROM 1) AS neg FROM j GROUP BY 1, 2),
t AS (SELECT model_version, sum(pos) AS P, sum(neg) AS N FROM g GROUP BY 1),
a AS (SELECT model_version, score, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn FROM g
      WINDOW w AS (PARTITION BY model_version ORDER BY score DESC))
SELECT model_version, CAST(NULL AS DOUBLE) AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr,
       CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT a.model_version, a.score, CASE WHEN N > 0 THEN cn / N END, CASE WHEN P > 0 THEN cp / P END
FROM a JOIN t USING (model_version)"""


def roc_curve_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each scoring model at every distinct score threshold."""
    return roc.roc_curve(scored_clicks(spark, data_dir), ["model_version"])


SCORE_FEED_AUDIT_SQL = """SELECT model_version, count(*) AS records, count(DISTINCT click_seq) AS pairs,
       count(*) - count(DISTINCT click_seq) AS resent,
       count(DISTINCT click_seq) FILTER (WHERE score IS NULL) AS null_scores,
       min(score) AS min_score, max(score) AS max_score,
       min(scored_at) AS first_scored, max(scored_at) AS last_scored
FROM model_scores GROUP BY model_version"""


def score_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, re-sent records, scored clicks, failed scores and score range per model."""
    s = read_table(spark, data_dir, "model_scores")
    null_seq = F.when(F.col("score").isNull(), F.col("click_seq"))
    return (s.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("click_seq").alias("pairs"),
                 F.count_distinct(null_seq).alias("null_scores"),
                 F.min("score").alias("min_score"), F.max("score").alias("max_score"),
                 F.min("scored_at").alias("first_scored"), F.max("scored_at").alias("last_scored"))
            .select("model_version", "records", F.col("pairs").cast("long"),
                    (F.col("records") - F.col("pairs")).cast("long").alias("resent"),
                    F.col("null_scores").cast("long"), "min_score", "max_score",
                    "first_scored", "last_scored"))


def calibrate_model_scores(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the true download probability behind each score of each deployed model.

    Models trained with weighted downloads overstate them; the calibrated value
    is the non-decreasing function of the score closest to the observed labels.
    Records that agree in click, version and score count once.
    """
    out = output_dir or new_output_dir(spark, "calibration")
    scores = given_scores(spark, data_dir).select("click_seq", "model_version", "score").distinct()
    labels = load_clicks(spark, data_dir).select("click_seq", F.col("is_attributed").alias("label"))
    return write_table(calibrate(scores.join(labels, "click_seq", "left"), f"{out}/ranges"), f"{out}/table")


COMPARE_DEPLOYED_MODELS_SQL = """WITH s AS (SELECT model_version AS v, click_seq, arg_max(score, score_id) AS score FROM model_scores
           WHERE score IS NOT NULL GROUP BY 1, 2),
c AS (SELECT DISTINCT click_seq, coalesce(is_attributed = 1, false) AS d FROM click_log),
p AS (SELECT a.v AS version_a, b.v AS version_b, d, a.score AS sa, b.score AS sb
      FROM s a JOIN s b ON a.click_seq = b.click_seq AND a.v < b.v JOIN c ON c.click_seq = a.click_seq),
r AS (SELECT *, count(*) FILTER (d) OVER pair AS m, count(*) FILTER (NOT d) OVER pair AS n,
        count(*) FILTER (d) OVER la - count(*) FILTER (d) OVER ea / 2 AS da,
        count(*) FILTER (NOT d) OVER la - count(*) FILTER (NOT d) OVER ea / 2 AS oa,
        count(*) FILTER (d) OVER lb - count(*) FILTER (d) OVER eb / 2 AS db,
        count(*) FILTER (NOT d) OVER lb - count(*) FILTER (NOT d) OVER eb / 2 AS ob
      FROM p WINDOW pair AS (PARTITION BY version_a, version_b),
        la AS (PARTITION BY version_a, version_b ORDER BY sa), ea AS (PARTITION BY version_a, version_b, sa),
        lb AS (PARTITION BY version_a, version_b ORDER BY sb), eb AS (PARTITION BY version_a, version_b, sb)),
x AS (SELECT *, CASE WHEN d THEN oa / nullif(n, 0) ELSE 1 - da / nullif(m, 0) END AS a,
        CASE WHEN d THEN ob / nullif(n, 0) ELSE 1 - db / nullif(m, 0) END AS b FROM r)
SELECT version_a, version_b, any_value(m) AS downloads, any_value(n) AS others, avg(a) FILTER (d) AS auc_a, avg(b) FILTER (d) AS auc_b,
  CASE WHEN any_value(m) > 1 AND any_value(n) > 1 THEN
    sqrt(var_samp(b - a) FILTER (d) / any_value(m) + var_samp(b - a) FILTER (NOT d) / any_value(n)) END AS std_error
FROM x GROUP BY version_a, version_b"""


def compare_deployed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUCs of each two deployed models on the clicks that both scored, with the standard error of their difference.

    Of several scores of a click by one model, the latest record counts.
    """
    scores = (given_scores(spark, data_dir)
              .groupBy("model_version", "click_seq").agg(F.max_by("score", "score_id").alias("score")))
    labels = load_clicks(spark, data_dir).select("click_seq", F.col("is_attributed").alias("label"))
    return compare(scores.join(labels, "click_seq"), new_output_dir(spark, "model_comparison"))


SHIFT_COLUMNS = ["ip", "app", "device", "os", "channel", "hour", "day"]

SCORING_SHIFT_REPORT_SQL = "WITH l AS (SELECT *, hour(click_time) AS hour, day(click_time) AS day FROM (SELECT DISTINCT * FROM click_log)),\n" \
    "u AS (SELECT *, hour(click_time) AS hour, day(click_time) AS day FROM test_clicks)\n" + " UNION ALL ".join(f"""
SELECT '{c}' AS column, count(u.v) AS levels, count(u.v) FILTER (WHERE l.n IS NULL) AS new_levels,
       CAST(coalesce(sum(u.n) FILTER (WHERE l.n IS NULL AND u.v IS NOT NULL), 0) AS BIGINT) AS new_clicks,
       sum(abs(coalesce(l.n, 0) / (SELECT count(*) FROM l) - coalesce(u.n, 0) / (SELECT count(*) FROM u))) / 2 AS distance
FROM (SELECT {c} AS v, count(*) AS n FROM l GROUP BY 1) l FULL JOIN (SELECT {c} AS v, count(*) AS n FROM u GROUP BY 1) u
  ON l.v IS NOT DISTINCT FROM u.v""" for c in SHIFT_COLUMNS)


def scoring_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the unlabelled clicks differ from the labelled ones, per model input.

    Both tables are counted in one aggregate per value, in which a missing value is a value too, so
    nothing is joined.  Shares are compared as whole numbers: the distance is exact.
    """
    labelled, unlabelled = F.col("labelled"), F.col("unlabelled")

    def values(clicks: DataFrame, is_labelled: int) -> DataFrame:
        parts = [F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("value")) for c in SHIFT_COLUMNS]
        return add_time_parts(clicks).select(F.inline(F.array(*parts)), F.lit(is_labelled).alias("labelled"),
                                             F.lit(1 - is_labelled).alias("unlabelled"))

    both = values(load_clicks(spark, data_dir), 1).unionByName(values(read_table(spark, data_dir, "test_clicks"), 0))
    counts = write_table(both.groupBy("column", "value").agg(F.sum(labelled).alias("labelled"), F.sum(unlabelled).alias("unlabelled")),
                         new_output_dir(spark, "value_counts"))
    totals = counts.groupBy("column").agg(F.sum(labelled).alias("all_labelled"), F.sum(unlabelled).alias("all_unlabelled"))
    number = "decimal(19,0)"
    apart = F.abs(labelled.cast(number) * F.col("all_unlabelled").cast(number) - unlabelled.cast(number) * F.col("all_labelled").cast(number))
    is_level = F.col("value").isNotNull() & (unlabelled > 0)
    is_new = is_level & (labelled == 0)
    # One row for each of seven columns.
    found = counts.join(F.broadcast(totals), "column").groupBy("column", "all_labelled", "all_unlabelled").agg(
        F.count_if(is_level).alias("levels"), F.count_if(is_new).alias("new_levels"),
        F.coalesce(F.sum(F.when(is_new, unlabelled)), F.lit(0)).alias("new_clicks"), F.sum(apart).cast("double").alias("apart"))
    names = spark.createDataFrame([(c,) for c in SHIFT_COLUMNS], "column string")
    whole = 2.0 * F.col("all_labelled") * F.col("all_unlabelled")
    return names.join(found, "column", "left").fillna(0, ["levels", "new_levels", "new_clicks"]).select(
        "column", "levels", "new_levels", "new_clicks", F.when(whole > 0, F.col("apart") / whole).alias("distance"))

"""Corpus jobs over the tables of a folder: each takes (spark, data_dir) and returns a DataFrame."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.bpe import encode_and_decode
from clicklens.llm.contamination import benchmark_hits
from clicklens.llm.credentials import KINDS, secret_spans
from clicklens.llm.language import fit_languages, predict_language
from clicklens.llm.outliers import judge_documents
from clicklens.llm.pages import main_text
from clicklens.llm.repeats import drop_repeats
from clicklens.llm.simhash import simhash_groups
from clicklens.llm.site_quality import score_quality
from clicklens.llm.surrogates import replace_personal_data
from clicklens.llm.top_scores import top_scores
from clicklens.sources.tables import read_table

#: Of the four parts into which documents fall by their id, the one never learned from.
HELD_OUT_PART = 2


def tokenizer_path() -> str:
    """The word tokenizer's definition in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT_PART, F.lit(False))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("found"))

    def spans(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def listed(*kinds: str) -> Column:
        return F.array_join(F.transform(spans(*kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(spans(kind)).cast("long").alias(f"n_{kind}")
              for kind in KINDS[:3]]
    return docs.select("doc_id", *counts, F.sha2(listed(*KINDS[:3]), 256).alias("base_sha256"),
                       listed(*KINDS).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    return simhash_groups(read_table(spark, data_dir, "documents"), shingle=4, radius=4)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ten benchmark words, and of which items."""
    hits = benchmark_hits(read_table(spark, data_dir, "benchmark"), "text", window=10)
    return read_table(spark, data_dir, "documents").select("doc_id", hits.alias("hit")).select(
        "doc_id", "hit.n_words", "hit.n_hit", F.size("hit.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit.item_ids", ","), 256).alias("items_sha256"),
        (F.col("hit.n_hit") > 0).alias("contaminated"), "hit.spans")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _held_out())
    model = fit_languages(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", predict_language(model, "text").alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the token ids and of the decoded text of each document."""
    docs = read_table(spark, data_dir, "documents")
    coded = docs.select("doc_id", encode_and_decode(spark, "text", tokenizer_path()).alias("c"))
    return coded.select("doc_id", F.col("c.n_tokens"), F.sha2("c.ids", 256).alias("ids_sha256"),
                        F.sha2("c.decoded", 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    cleaned = drop_repeats(read_table(spark, data_dir, "documents"), window=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text(spark, "html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics of each document and whether rules and robust outlier distances keep it."""
    return judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def pseudonymised_documents(spark: SparkSession, data_dir: str, secret: str = "change-me") -> DataFrame:
    """Documents with personal data replaced by surrogates; production runs pass their own secret."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), secret)


def document_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document from its text, its source and the language section of that source."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, read_table(spark, data_dir, "labels"), host="source", path="lang")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most like each fiftieth vector, by exact inner product."""
    return top_scores(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)

"""Preparation of a training corpus: from raw documents to token ids, stage by stage.

Each stage takes (spark, docs, data_dir), works on every document that the stages
before it kept and returns a DataFrame, which is written as Parquet and read again
as the next stage's documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.bpe import encode_and_decode
from clicklens.llm.contamination import benchmark_hits
from clicklens.llm.credentials import redact_secrets
from clicklens.llm.language import UNDETERMINED, fit_languages, predict_language
from clicklens.llm.queries import tokenizer_path
from clicklens.llm.simhash import one_of_each_group
from clicklens.session import new_output_dir
from clicklens.sources.tables import read_table


#: Consecutive words shared with a benchmark item that show copying.
COPIED_WORDS = 10


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays ambiguous."""
    model = fit_languages(docs)
    found = docs.withColumn("_found", predict_language(model, "text"))
    return found.where((F.col("_found.lang") != UNDETERMINED) & ~F.col("_found.ambiguous")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return one_of_each_group(docs, shingle=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark item.

    Items of fewer words, such as short answers, occur in any text and drop nothing.
    """
    words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10ffff}]+"))
    items = read_table(spark, data_dir, "benchmark").where(words >= COPIED_WORDS)
    hits = benchmark_hits(items, "text", window=COPIED_WORDS)
    return docs.withColumn("_hits", hits).where("_hits.n_hit = 0").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mark; n_chars follows the new text."""
    return docs.withColumns({"text": redact_secrets("text")}).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    return docs.select("doc_id", "lang", "source", encode_and_decode(spark, "text", tokenizer_path()).alias("_c")) \
        .select("doc_id", "lang", "source", "_c.n_tokens", "_c.ids", "_c.decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result of each is written to the shared folder."""
    docs, folder = read_table(spark, data_dir, "documents"), new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""The corpus operators applied to stored tables, one job each.

Every job takes ``(spark, root)``, where ``root`` holds ``<table>.parquet``,
works on the whole table and returns one row per document (or answer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.decontaminate import find_benchmark_passages
from pulsewatch.llm.html_text import extract_text
from pulsewatch.llm.language import learn_and_identify
from pulsewatch.llm.mixing import fair_queue_mix
from pulsewatch.llm.personal_data import personal_data_report
from pulsewatch.llm.secrets import secret_report
from pulsewatch.llm.shingle_join import near_duplicate_classes
from pulsewatch.llm.suffix_dedup import remove_repeats
from pulsewatch.llm.token_counts import count_tokens
from pulsewatch.llm.vector_topk import quantised, top_inner_products
from pulsewatch.llm.word_table import decode, encode
from pulsewatch.sources.tables import read_table


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    return personal_data_report(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products for every hundredth embedding, against all others."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("v"))
    return top_inner_products(vectors, vectors.where("id % 100 = 0"), k=10)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a training mix of all sources takes."""
    return fair_queue_mix(read_table(spark, root, "documents"))


def visible_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every stored web page."""
    return extract_text(read_table(spark, root, "pages"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with live ones told from copied examples."""
    return secret_report(read_table(spark, root, "documents"))


def language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return learn_and_identify(read_table(spark, root, "documents")).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return count_tokens(read_table(spark, root, "documents")).select("doc_id", "n_tokens", "section_tokens")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Size and near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place."""
    return find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte strings that appear earlier in the corpus."""
    left = remove_repeats(read_table(spark, root, "documents", ["doc_id", "text"]))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and hash of every document's token ids, and the hash of the text they decode to."""
    coded = decode(encode(read_table(spark, root, "documents", ["doc_id", "text"])))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps.
Between stages the documents are written as Parquet and read again, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.common import broadcast_if_small, with_place
from pulsewatch.llm.decontaminate import without_benchmark_passages
from pulsewatch.llm.language import UNDETERMINED, fit_language_model, identify_language
from pulsewatch.llm.mixing import fair_queue_mix
from pulsewatch.llm.secrets import redact_live_secrets
from pulsewatch.llm.shingle_join import place_classes
from pulsewatch.plans.common import materialize
from pulsewatch.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those whose language is ambiguous."""
    judged = identify_language(docs, fit_language_model(docs))
    return judged.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every near-duplicate class, the one with the smallest id if any has one."""
    placed = with_place(docs)
    others = materialize(spark, place_classes(placed).where("component != _place").select("_place"), "class-members")
    kept = placed.join(broadcast_if_small(others), "_place", "left_anti")
    if not placed.groupBy("_place").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["_place"])
    return kept.select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark_passages(docs, read_table(spark, root, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask live-looking credentials in the texts; all documents stay."""
    return redact_live_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the training mix, with the words it takes from each and their order in it."""
    taken = fair_queue_mix(docs).where("taken > 0").groupBy("doc_id").agg(F.max("taken").alias("taken"), F.min("finish_time").alias("finish_time"))
    mix = materialize(spark, taken.withColumnRenamed("doc_id", "mixed"), "mix")
    return docs.join(broadcast_if_small(mix), F.col("doc_id").eqNullSafe(F.col("mixed"))).drop("mixed")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs

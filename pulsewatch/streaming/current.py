"""A table of current verdicts, kept up to date by a stream of files.

Every micro-batch appends one small summary per reading it carried.  Summaries
of a reading merge in any order, so a correction is an append, never a
rewrite, and readers see whole micro-batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.streaming.sinks import read_appended


def summarise(scored: DataFrame) -> DataFrame:
    """Scored rows ``reading_id, source_file, device_id, score, prediction`` as one summary per reading.

    Rows of a reading within one file are repeats and count once.
    """
    last = F.max(F.struct("source_file", "device_id", "score", "prediction")).alias("last")
    per_file = scored.groupBy("reading_id", "source_file").agg(last)
    return per_file.groupBy("reading_id").agg(
        F.max("last").alias("last"),
        F.min(F.struct("source_file", "last.prediction")).alias("first"),
        F.count(F.lit(1)).alias("files"),
    )


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """One row per reading from all committed summaries: the verdict of its last file, and that of its first."""
    merged = read_appended(spark, path).groupBy("reading_id").agg(
        F.max("last").alias("last"), F.min("first").alias("first"), F.sum("files").alias("files")
    )
    return merged.select(
        "reading_id", "last.source_file", "last.device_id", "files",
        F.col("first.prediction").alias("first_prediction"), "last.score", "last.prediction",
    )

"""Landed JSON-lines files (gzip or plain), read as text and parsed by name.

Files are read with Spark's text source, so each line becomes one row and the
file name comes from the hidden ``_metadata`` column.  Parsing is done by
:func:`pulsewatch.operators.rescue.parse_json_lines`, which applies an explicit
schema field by field: a value of the wrong JSON type nulls only its own field.
Gzip files cannot be split, so a folder of N files scans as N tasks; callers
that do heavy work afterwards should repartition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The reading schema of landed, labelled files: field name and type, in order.
READING_FIELDS = [
    ("timestamp", "string"),
    ("device_id", "bigint"),
    ("signal_1", "double"),
    ("signal_2", "double"),
    ("signal_3", "bigint"),
    ("anomaly", "bigint"),
]


def reading_schema() -> StructType:
    return StructType.fromDDL(", ".join(f"{n} {t}" for n, t in READING_FIELDS))


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``: ``file_name, line``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def spread_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (``file_name, line``) dealt to all cores, as a compressed file is read by one task."""
    return lines.repartition(lines.sparkSession.sparkContext.defaultParallelism, "file_name", "line")


def read_readings(spark: SparkSession, path: str, fields=None) -> DataFrame:
    """Landed readings with an explicit schema, one row per non-empty line.

    Keeps the source file name.  Unknown keys are dropped; see
    :func:`pulsewatch.operators.rescue.parse_json_lines` for type rules.
    """
    from pulsewatch.operators.rescue import parse_json_lines

    fields = fields or READING_FIELDS
    lines = read_landed_lines(spark, path).where(F.length("line") > 0)
    parsed = parse_json_lines(lines, fields, rescue_col=None)
    return parsed.select("file_name", *[n for n, _ in fields])

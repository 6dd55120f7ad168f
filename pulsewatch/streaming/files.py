"""Arriving JSON-lines files as a stream, with a schema pinned at first start.

Each new file in the landing folder is read once (the file source records
taken files in the checkpoint), at most ``max_files`` per micro-batch.  Lines
are parsed by name against an explicit schema; anything that does not fit
goes to ``_rescued_data`` instead of failing the stream.
"""

from __future__ import annotations

import json
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType

from pulsewatch.functions.times import epoch_seconds, parse_reading_time
from pulsewatch.operators.rescue import json_object, parse_json_lines
from pulsewatch.operators.verdicts import verdict
from pulsewatch.sources.landed import READING_FIELDS, spread_lines

RESCUE = "_rescued_data"


def infer_schema(spark: SparkSession, landing_dir: str) -> StructType:
    """The fields of the first landed file by name, in name order, with ``_rescued_data`` last.

    Keys are case-sensitive.  Integral numbers are bigint, other numbers
    double; nested values and keys with values of several kinds are string.
    """
    first = spark.read.format("binaryFile").load(landing_dir).agg(F.min("path")).first()[0]
    if first is None:
        raise FileNotFoundError(f"no file has landed in {landing_dir}")
    entries = spark.read.text(first).select(F.explode(json_object("value")).alias("name", "value"))
    kinds = entries.groupBy("name").agg(F.schema_of_variant_agg("value").alias("kind")).orderBy("name").collect()

    def field_type(kind: str) -> DataType:
        number = DoubleType() if kind.startswith(("DECIMAL", "DOUBLE", "FLOAT")) else StringType()
        return {"BIGINT": LongType(), "BOOLEAN": BooleanType()}.get(kind, number)

    return StructType([*(StructField(r.name, field_type(r.kind)) for r in kinds), StructField(RESCUE, StringType())])


def pinned_schema(spark: SparkSession, landing_dir: str, location: str) -> StructType:
    """The landing folder's schema, inferred at the first call and stored at ``location``.

    Later calls return the stored schema unchanged, whatever has landed
    since, so it records what the stream started from.
    """
    stored = os.path.join(location, "schema")
    try:
        text = "".join(r[0] for r in spark.read.text(stored).collect())
        if text:
            return StructType.fromJson(json.loads(text))
    except AnalysisException:
        pass
    schema = infer_schema(spark, landing_dir)
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("errorifexists").text(stored)
    return schema


def schema_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """A schema as rows: ``field_name, field_type, position``."""
    rows = [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "field_name string, field_type string, position int")


def read_line_stream(spark: SparkSession, landing_dir: str, max_files: int = 1) -> DataFrame:
    """Lines of newly landed files: ``file_name, line``; each file taken once."""
    raw = spark.readStream.format("text").option("maxFilesPerTrigger", max_files).load(landing_dir)
    return raw.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def read_reading_stream(
    spark: SparkSession, landing_dir: str, max_files: int = 1, fields=None, rescue: bool = False
) -> DataFrame:
    """Readings parsed from arriving files, one row per non-empty line."""
    fields = fields or READING_FIELDS
    lines = spread_lines(read_line_stream(spark, landing_dir, max_files).where(F.length("line") > 0))
    parsed = parse_json_lines(lines, fields, rescue_col=RESCUE if rescue else None)
    return parsed.select("file_name", *[n for n, _ in fields], *([RESCUE] if rescue else []))


def scoring_input(parsed: DataFrame) -> DataFrame:
    """Typed scoring columns: timestamp parsed (UTC), epoch, step signal as int."""
    return parsed.select(
        "file_name",
        parse_reading_time("timestamp").alias("timestamp"),
        "device_id",
        "signal_1",
        "signal_2",
        F.col("signal_3").try_cast("int").alias("signal_3"),
        "anomaly",
        RESCUE,
    ).withColumn("epoch", epoch_seconds("timestamp"))


def score_readings(df: DataFrame, model) -> DataFrame:
    """Add the forest's ``score`` and ``prediction``; all input columns stay."""
    spark = df.sparkSession
    features = [F.col(c).cast("double") for c in model.feature_names]
    scored = df.withColumn("score", model.score_column(spark, features))
    return scored.withColumn("prediction", verdict(F.col("score"), model.threshold))

"""Jobs over raw and labelled readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions.numbers import to_int32
from pulsewatch.functions.times import epoch_seconds as epoch_of
from pulsewatch.functions.times import parse_reading_time
from pulsewatch.operators import prepare, reports, sampling
from pulsewatch.operators.rescue import json_object, parse_json_lines, rescued_entries
from pulsewatch.plans.common import materialize
from pulsewatch.session import new_work_dir
from pulsewatch.sources.landed import READING_FIELDS
from pulsewatch.sources.tables import read_table

RAW_COLUMNS = [
    "reading_id", "source_file", "timestamp", "device_id", "user_id", "calories_burnt", "miles_walked", "num_steps",
]
LABELLED_COLUMNS = ["row_id", "batch_id", "timestamp", "device_id", "signal_1", "signal_2", "signal_3", "anomaly"]


def raw_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_readings", RAW_COLUMNS)


def labelled_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labelled_readings", LABELLED_COLUMNS)


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Every raw reading with its time text parsed to a UTC timestamp (NULL if malformed)."""
    return raw_readings(spark, root).select(
        "reading_id", "source_file", "timestamp", parse_reading_time("timestamp").alias("ts")
    )


def epoch_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Every raw reading with its time as whole seconds since 1970, the model feature."""
    return raw_readings(spark, root).select(
        "reading_id", "source_file", epoch_of(parse_reading_time("timestamp")).alias("epoch")
    )


def feature_projection(spark: SparkSession, root: str) -> DataFrame:
    """Model features of labelled readings, with row_id to realign and the label apart."""
    df = labelled_readings(spark, root)
    return df.select(
        "row_id", "signal_1", "signal_2", "signal_3",
        epoch_of(parse_reading_time("timestamp")).alias("epoch"),
        F.col("anomaly").alias("label"),
    )


def device_reading_drift(spark: SparkSession, root: str) -> DataFrame:
    """Device-days whose calories or miles per step leave the device's own baseline: sensor faults without labels."""
    return reports.reading_drift(labelled_readings(spark, root).withColumn("ts", parse_reading_time("timestamp")))


def exact_sample(spark: SparkSession, root: str, rate: float = 0.005, seed: int = 42) -> DataFrame:
    """Exactly floor(n x rate) raw readings from each landed file."""
    return sampling.exact_sample(raw_readings(spark, root), rate=rate, by=["source_file"], seed=seed)


def dedupe_device_readings(spark: SparkSession, root: str) -> DataFrame:
    """One current row per reading id: repeats collapse, later files win."""
    return prepare.latest_readings(raw_readings(spark, root))


def reading_validation_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split raw readings into valid and quarantined rows, each with its reason.

    One pass writes both tables: ``<out>/status=valid`` holds the readings fit
    for scoring and ``<out>/status=quarantined`` the rest with their reason.
    The result reads both back.
    """
    out = out or new_work_dir(spark, "validated")
    checked = prepare.validate_readings(raw_readings(spark, root))
    checked.write.mode("overwrite").partitionBy("status").parquet(out)
    back = spark.read.parquet(out)
    return back.select("reading_id", "source_file", "status", "reason")


def late_reading_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, how many readings were older than earlier files' newest, and by how much."""
    return prepare.late_arrivals(raw_readings(spark, root))


def device_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Readings, steps, calories and distance per device and hour, after de-duplication."""
    return prepare.hourly_activity(prepare.latest_readings(raw_readings(spark, root)))


def hourly_device_anomalies(spark: SparkSession, root: str, more_than: int = 2) -> DataFrame:
    """Device-hours with more than ``more_than`` distinct anomalous-labelled reading times."""
    df = labelled_readings(spark, root).where(F.col("anomaly") == -1)
    return reports.device_hour_report(df.withColumn("ts", parse_reading_time("timestamp")), "ts", more_than)


def per_batch_anomaly_rate(spark: SparkSession, root: str, rate: float = 0.005) -> DataFrame:
    """Checks that every labelled batch carries exactly floor(rows x rate) anomalies."""
    df = labelled_readings(spark, root)
    agg = df.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("anomaly") == -1, 1)).alias("anomalies")
    )
    agg = agg.withColumn("expected", sampling.floor_share(F.col("rows"), rate))
    return agg.withColumn("ok", F.col("anomalies") == F.col("expected"))


def train_test_split(spark: SparkSession, root: str, test_size: float = 0.25, seed: int = 123) -> DataFrame:
    """Every labelled reading marked train or test; exactly ceil(n / 4) are test."""
    df = labelled_readings(spark, root).select("row_id")
    return sampling.train_test_split(df, test_size=test_size, key=["row_id"], seed=seed).select("row_id", "split")


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines", ["file_name", "line_no", "line"])


def cast_signal(spark: SparkSession, root: str) -> DataFrame:
    """The step signal of each landed JSON object coerced to a 32-bit integer, never failing."""
    lines = landing_lines(spark, root)
    m = json_object("line")
    v = F.try_element_at(m, F.lit("signal_3"))
    raw = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")).when(
        F.schema_of_variant(v) != "VOID", F.to_json(v)
    )
    return lines.where(m.isNotNull()).select("file_name", "line_no", to_int32(raw).alias("signal_3"))


def stream_rescue(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines parsed against the reading schema, misfits kept as JSON in ``_rescued_data``."""
    lines = landing_lines(spark, root).where(F.length("line") > 0)
    parsed = parse_json_lines(lines, READING_FIELDS)
    return parsed.select("file_name", "line_no", *[n for n, _ in READING_FIELDS], "_rescued_data")


def rescued_field_report(spark: SparkSession, root: str) -> DataFrame:
    """Per rescued key: lines and files carrying it and its shortest value, to watch schema drift."""
    lines = landing_lines(spark, root).where(F.length("line") > 0)
    entries = rescued_entries(lines, READING_FIELDS)
    per_line = entries.groupBy("file_name", "line_no", "key").agg(
        F.min(F.struct(F.length("value_text"), F.col("value_text"))).alias("shortest")
    )
    return per_line.groupBy(F.col("key").alias("field_name")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
        F.min("shortest").getField("value_text").alias("example"),
    )


def fault_burst_report(spark: SparkSession, root: str) -> DataFrame:
    """Device-hours with four or more readings at eight times the device's typical steps.

    Faulty sensors send short bursts of wildly high step counts; listing
    them per device and hour separates hardware faults from the injected
    anomalies the models are trained on.
    """
    df = labelled_readings(spark, root).select("device_id", "timestamp", F.col("signal_3").alias("num_steps"))
    return prepare.fault_bursts(df)


# Reference SQL (DuckDB, tables as views under their names) for jobs whose
# result plain SQL can state; tests compare the jobs with these.
READING_TIME_SQL = (
    "CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{1,6}}$') "
    "THEN try_strptime(rpad({col}, 26, '0'), '%Y-%m-%d %H:%M:%S.%f') END"
)

PARSED_READING_TIMES_SQL = f"""
SELECT reading_id, source_file, timestamp, {READING_TIME_SQL.format(col='timestamp')} AS ts
FROM device_readings
"""

READING_EPOCH_SECONDS_SQL = f"""
SELECT reading_id, source_file,
       CAST(floor(epoch_us({READING_TIME_SQL.format(col='timestamp')}) / 1000000) AS BIGINT) AS epoch
FROM device_readings
"""

LATEST_READINGS_SQL = """
SELECT DISTINCT ON (reading_id) reading_id, source_file, timestamp, device_id, user_id,
       calories_burnt, miles_walked, num_steps
FROM device_readings
ORDER BY reading_id, source_file DESC
"""

READING_QUARANTINE_SQL = f"""
SELECT reading_id, source_file,
       CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason
FROM (
  SELECT reading_id, source_file,
         CASE WHEN {READING_TIME_SQL.format(col='timestamp')} IS NULL THEN 'timestamp'
              WHEN device_id IS NULL THEN 'device_id'
              WHEN calories_burnt IS NULL OR miles_walked IS NULL OR num_steps IS NULL THEN 'measure_null'
              WHEN calories_burnt < 0 OR miles_walked < 0 OR num_steps < 0 THEN 'measure_negative'
         END AS reason
  FROM device_readings)
"""

LATE_READINGS_PER_FILE_SQL = f"""
WITH timed AS (
  SELECT source_file, {READING_TIME_SQL.format(col='timestamp')} AS ts FROM device_readings),
usable AS (SELECT * FROM timed WHERE ts IS NOT NULL),
per_file AS (SELECT source_file, max(ts) AS file_max FROM usable GROUP BY source_file),
marks AS (
  SELECT source_file,
         max(file_max) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM per_file)
SELECT u.source_file, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE u.ts < m.mark)::BIGINT AS late,
       max(CASE WHEN u.ts < m.mark THEN (epoch_us(m.mark) - epoch_us(u.ts)) / 1000000.0 END)::DOUBLE AS max_late_seconds
FROM usable u JOIN marks m USING (source_file)
GROUP BY u.source_file
"""

LABELLED_ANOMALY_HOURS_SQL = f"""
WITH flagged AS (
  SELECT device_id, {READING_TIME_SQL.format(col='timestamp')} AS ts
  FROM labelled_readings WHERE anomaly = -1)
SELECT device_id, date_trunc('hour', ts) AS hour, count(DISTINCT ts)::BIGINT AS anomaly_count
FROM flagged WHERE ts IS NOT NULL AND device_id IS NOT NULL
GROUP BY device_id, date_trunc('hour', ts)
HAVING count(DISTINCT ts) > 2
ORDER BY hour, device_id
"""

BATCH_ANOMALY_RATE_SQL = """
SELECT batch_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE anomaly = -1)::BIGINT AS anomalies,
       (count(*) * 5 // 1000)::BIGINT AS expected,
       count(*) FILTER (WHERE anomaly = -1) = count(*) * 5 // 1000 AS ok
FROM labelled_readings
GROUP BY batch_id
"""

LABELLED_FEATURES_SQL = f"""
SELECT row_id, signal_1, signal_2, signal_3,
       CAST(floor(epoch_us({READING_TIME_SQL.format(col='timestamp')}) / 1000000) AS BIGINT) AS epoch,
       anomaly AS label
FROM labelled_readings
"""


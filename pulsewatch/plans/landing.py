"""Jobs over landed JSON-lines files: scans, preparation and streaming scoring.

These take folder paths: the landing folder files arrive in, and the output,
checkpoint and schema folders the jobs own.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsewatch.functions.times import parse_reading_time
from pulsewatch.operators.prepare import inject_anomalies
from pulsewatch.operators.registry import stage_holder
from pulsewatch.operators.rescue import parse_json_lines
from pulsewatch.operators.sampling import floor_share
from pulsewatch.operators.stored_models import load_model
from pulsewatch.plans.common import materialize
from pulsewatch.plans.forest import FOREST_NAME, production_forest, score_raw_readings
from pulsewatch.sources.landed import READING_FIELDS, read_landed_lines, read_readings, spread_lines
from pulsewatch.sources.writers import filesystem_of, new_run_folder, write_json_by_batch, write_json_files, write_line_files
from pulsewatch.streaming import alerts, current, files, monitors, sinks

# Raw readings as they land: field name and type.
RAW_FIELDS = [
    ("reading_id", "bigint"),
    ("timestamp", "string"),
    ("device_id", "bigint"),
    ("user_id", "bigint"),
    ("calories_burnt", "double"),
    ("miles_walked", "double"),
    ("num_steps", "bigint"),
]
LABELLED_DDL = (
    "row_id bigint, timestamp string, device_id bigint, signal_1 double, signal_2 double, "
    "signal_3 bigint, anomaly int, batch_id bigint"
)


def json_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed readings with the explicit reading schema and their file name."""
    return read_readings(spark, landing_dir)


def _path_key(path: str) -> Column:
    """A file's path with one slash after the scheme; Spark writes one or three."""
    return F.regexp_replace(path, "^([A-Za-z0-9]+):/+", "$1:/")


def landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """``path, file_name, file_bytes`` of every file in the folder."""
    files = spark.read.format("binaryFile").load(landing_dir)
    found = files.select(_path_key("_metadata.file_path").alias("path"), F.col("length").alias("file_bytes"))
    # Scans leave out files without a single byte, but the reader lists them.
    listed = spark.createDataFrame([(path,) for path in files.inputFiles()], "path string").select(_path_key("path").alias("path"))
    return listed.join(found, "path", "left").select(
        "path", F.substring_index("path", "/", -1).alias("file_name"), F.coalesce("file_bytes", F.lit(0)).cast("bigint").alias("file_bytes")
    )


def file_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed file, empty ones included: lines, non-empty records, longest line and text in UTF-8 bytes, size in storage."""
    listed = landed_files(spark, landing_dir)
    lines = spark.read.text(landing_dir).select(_path_key("_metadata.file_path").alias("path"), F.octet_length("value").alias("bytes"))
    counted = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("bytes") > 0, 1)).alias("records"),
        F.max("bytes").alias("max_line_bytes"),
        F.sum("bytes").alias("text_bytes"),
    )
    sums = ["lines", "records", "max_line_bytes", "text_bytes"]
    return listed.join(counted, "path", "left").select(
        "file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in sums], "file_bytes"
    )


def reject_files_job(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Write landed lines that can't be scored, unchanged, to one reject file per landed file, and list all reject files.

    A line is rejected if it isn't empty and its time or a signal can't be
    read.  Files without such lines get an empty reject file.  A second run
    writes the same names again.
    """
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())  # keeps a file's line order
    lines = spark.read.text(landing_dir).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"), place.alias("place"))
    parsed = parse_json_lines(lines.where(F.length("line") > 0), READING_FIELDS, rescue_col=None)
    features = [parse_reading_time("timestamp"), F.col("signal_1"), F.col("signal_2"), F.col("signal_3").try_cast("int")]
    rejected = parsed.where(F.array_contains(F.array(*[f.isNull() for f in features]), True))
    landed = landed_files(spark, landing_dir).select("file_name")
    rejected = materialize(spark, rejected.select("file_name", "line", "place"), "rejected-lines")
    write_line_files(rejected, out_dir, ["place"], landed).collect()
    return file_inventory(spark, out_dir).select("file_name", "lines", "text_bytes", "file_bytes")


def prepare_labelled_readings(
    spark: SparkSession, landing_dir: str, out_dir: str, rate: float = 0.005, seed: int = 42
) -> DataFrame:
    """Label raw landed readings, inject exactly floor(n x rate) anomalies per file, write them back.

    Reads every landed file once with the raw schema, marks and corrupts the
    chosen rows, renames the measures to signals, and writes one gzip
    JSON-lines file per input file under the same name, in a new folder under
    ``out_dir``.  The result is the rows read back from there; if their number
    differs from the input's, the job fails.
    """
    lines = spread_lines(read_landed_lines(spark, landing_dir).where(F.length("line") > 0))
    raw = parse_json_lines(lines, RAW_FIELDS, rescue_col=None).select(
        F.col("file_name").alias("source_file"), *[n for n, _ in RAW_FIELDS]
    )
    raw = materialize(spark, raw, "landed-readings")
    labelled = inject_anomalies(raw, rate=rate, by="source_file", seed=seed)
    cols = ["reading_id", "timestamp", "device_id", "signal_1", "signal_2", "signal_3", "anomaly"]
    folder = new_run_folder(out_dir)
    write_json_files(labelled.select("source_file", *cols), folder, "source_file", order=["reading_id"]).collect()
    fields = [("reading_id", "bigint"), ("timestamp", "string"), ("device_id", "bigint"), ("signal_1", "double"),
              ("signal_2", "double"), ("signal_3", "bigint"), ("anomaly", "int")]
    back = read_landed_lines(spark, folder).where(F.length("line") > 0)
    expected, found = raw.count(), back.count()
    if found != expected:
        raise RuntimeError(f"{folder} holds {found} rows, the landed files hold {expected}")
    return parse_json_lines(spread_lines(back), fields, rescue_col=None).select(F.col("file_name").alias("source_file"), *cols)


def prepared_files_check(spark: SparkSession, landing_dir: str, out_dir: str, rate: float = 0.005) -> DataFrame:
    """Prepare the landed files, then compare rows, times and injected anomalies per file with the raw files."""
    raw = read_landed_lines(spark, landing_dir).where(F.length("line") > 0)
    raw = raw.groupBy(F.col("file_name").alias("source_file")).agg(F.count(F.lit(1)).alias("raw_rows"))
    prepared = prepare_labelled_readings(spark, landing_dir, out_dir, rate).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("prepared_rows"),
        F.count(parse_reading_time("timestamp")).alias("timed_rows"),
        F.count(F.when(F.col("anomaly") == -1, 1)).alias("anomalies"),
    )
    wanted = floor_share(F.col("raw_rows"), rate)
    return raw.join(prepared, "source_file", "full").na.fill(0).withColumn(
        "ok", (F.col("prepared_rows") == F.col("raw_rows")) & (F.col("anomalies") == wanted)
    )


def json_sink(spark: SparkSession, labelled: DataFrame, out_dir: str) -> DataFrame:
    """Write labelled readings as gzip JSON lines, one folder per batch, and read them back."""
    write_json_by_batch(labelled, out_dir, "batch_id")
    back = spark.read.schema(LABELLED_DDL).json(out_dir)
    return back.select("row_id", "batch_id", "timestamp", "device_id", "signal_1", "signal_2", "signal_3", "anomaly")


def stream_readings(spark: SparkSession, landing_dir: str, out: str, checkpoint: str, max_files: int = 1) -> str:
    """Append arriving readings (parsed, no scoring) to a Parquet table; rerun to pick up new files."""
    sinks.run_to_parquet(files.read_reading_stream(spark, landing_dir, max_files), out, checkpoint)
    return out


def scored_stream(
    spark: SparkSession, root: str, landing_dir: str, state_dir: str, max_files: int = 1, registry: str | None = None
) -> DataFrame:
    """The scoring stream over a landing folder, not yet started.

    Pins the landing schema under ``state_dir`` on the first call and
    resolves the production forest once per start; ``registry`` holds
    versions trained and promoted later.  Known fields keep their types
    whatever was pinned.
    """
    files.pinned_schema(spark, landing_dir, os.path.join(state_dir, "schema"))
    model = production_forest(spark, root, registry=registry)
    parsed = files.read_reading_stream(spark, landing_dir, max_files, rescue=True)
    return files.score_readings(files.scoring_input(parsed), model)


def stream_scoring(
    spark: SparkSession, root: str, landing_dir: str, out: str, state_dir: str, max_files: int = 1
) -> str:
    """Score what has landed since the last run and append it to the scored table at ``out``.

    ``state_dir`` holds the pinned schema and the checkpoint; running again
    on the same folders resumes after the last committed micro-batch.
    """
    stream = scored_stream(spark, root, landing_dir, state_dir, max_files)
    sinks.run_to_parquet(stream, out, os.path.join(state_dir, "checkpoint"))
    return out


def start_scoring(
    spark: SparkSession,
    root: str,
    landing_dir: str,
    out: str,
    state_dir: str,
    interval: str = "5 seconds",
    max_files: int = 100,
    registry: str | None = None,
) -> StreamingQuery:
    """Keep scoring files as they land, until the returned query is stopped.

    Each ``interval`` up to ``max_files`` new files are scored and committed
    to the table at ``out``, which can be read meanwhile.
    """
    stream = scored_stream(spark, root, landing_dir, state_dir, max_files, registry)
    return sinks.start_to_parquet(stream, out, os.path.join(state_dir, "checkpoint"), interval)


def _version_for(state_dir: str, batch_id: int, current: Callable[[], int]) -> int:
    """The model version of a micro-batch: the current one, noted so that a repeated batch keeps it."""
    filesystem, base = filesystem_of(f"{state_dir}/versions")
    note = f"{base}/{batch_id}"
    if filesystem.get_file_info(note).size:
        with filesystem.open_input_stream(note) as stream:
            return int(stream.read())
    version = current()
    filesystem.create_dir(base, recursive=True)
    with filesystem.open_output_stream(note) as stream:
        stream.write(str(version).encode())
    return version


def start_current_model_scoring(
    spark: SparkSession,
    root: str,
    landing_dir: str,
    out: str,
    state_dir: str,
    registry: str,
    interval: str = "5 seconds",
    max_files: int = 100,
) -> StreamingQuery:
    """Keep scoring files as they land, always with the forest that holds production at that time.

    The production version is looked up for every micro-batch, so a promotion
    takes effect without a restart.  Each row names its ``version``.  Read the
    table with :func:`pulsewatch.streaming.sinks.read_appended`.
    """
    readings = files.scoring_input(files.read_reading_stream(spark, landing_dir, max_files, rescue=True))
    models = {}

    def score(batch: DataFrame, batch_id: int) -> None:
        def scored() -> DataFrame:
            version = _version_for(state_dir, batch_id, lambda: stage_holder(spark, root, FOREST_NAME, registry=registry))
            if version not in models:
                models.clear()
                models[version] = load_model(spark, root, FOREST_NAME, registry=registry, version=version)
            return files.score_readings(batch, models[version]).withColumn("version", F.lit(version).cast("bigint"))

        sinks.append_once(out, batch_id, scored)

    writer = readings.writeStream.foreachBatch(score).option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    return writer.trigger(processingTime=interval).start()


def scored_file_report(spark: SparkSession, scored_path: str) -> DataFrame:
    """Per landed file: scored records, and how many were flagged, left without a verdict, or rescued."""
    number = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    return sinks.read_committed(spark, scored_path).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        number(F.col("prediction") == -1, "flagged"),
        number(F.col("prediction").isNull(), "unscored"),
        number(F.col("_rescued_data").isNotNull(), "rescued"),
    )


def stream_alerts(
    spark: SparkSession, root: str, landing_dir: str, out: str, state_dir: str, more_than: int = 2, max_files: int = 1
) -> DataFrame:
    """Score what has landed since the last run and append each new device-hour alert once to the table at ``out``.

    Alerts count arrivals, so files must land in name order.  Running again on
    the same folders goes on after the last committed micro-batch.  The
    table can be read while the stream runs.
    """
    raised = alerts.device_hour_alerts(scored_stream(spark, root, landing_dir, state_dir, max_files), more_than)
    sinks.run_to_parquet(raised, out, os.path.join(state_dir, "checkpoint"))
    return spark.read.schema(alerts.ALERTS).parquet(out)


def stream_current_verdicts(
    spark: SparkSession, root: str, landing_dir: str, out: str, state_dir: str, max_files: int = 1
) -> DataFrame:
    """Score raw readings that have landed since the last run, and return the current verdict of every reading.

    A reading sent again in a later file gets that file's verdict.  The
    result does not depend on the order of files or on stops between them.
    """
    model = production_forest(spark, root)
    readings = files.read_reading_stream(spark, landing_dir, max_files, RAW_FIELDS)

    def add(batch: DataFrame, batch_id: int) -> None:
        # As part of the stream, this condition and all parsing for it would move to the few tasks that read files.
        named = batch.where("reading_id IS NOT NULL")
        scored = score_raw_readings(named.withColumnRenamed("file_name", "source_file"), model)
        sinks.append_once(out, batch_id, lambda: current.summarise(scored))

    writer = readings.writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()
    return current.read_current(spark, out)


def stream_scoring_to_table(
    spark: SparkSession, root: str, landing_dir: str, table: str, path: str, state_dir: str, max_files: int = 4
) -> DataFrame:
    """Score arriving files into a named catalog table; returns the table read by name.

    A compressed file is read by one task, so up to ``max_files`` waiting files are taken together.
    """
    stream = scored_stream(spark, root, landing_dir, state_dir, max_files)
    sinks.run_to_table(stream, table, path, os.path.join(state_dir, "checkpoint"))
    return spark.read.table(table)


def chain_scored(spark: SparkSession, scored_path: str, out: str, checkpoint: str) -> str:
    """Copy committed scored rows to a second table through a stream with its own checkpoint."""
    schema = spark.read.parquet(scored_path).schema
    sinks.run_to_parquet(sinks.read_table_stream(spark, scored_path, schema), out, checkpoint)
    return out


def running_totals(spark: SparkSession, scored_path: str, out: str, checkpoint: str) -> DataFrame:
    """Running total and anomaly count over the scored table, read as a stream."""
    schema = spark.read.parquet(scored_path).schema
    sinks.run_complete(monitors.anomaly_totals(sinks.read_table_stream(spark, scored_path, schema)), out, checkpoint)
    return _published(spark, out, monitors.anomaly_totals(spark.createDataFrame([], schema)))


def running_prediction_counts(spark: SparkSession, scored_path: str, out: str, checkpoint: str) -> DataFrame:
    """Running record counts per prediction over the scored table, read as a stream."""
    schema = spark.read.parquet(scored_path).schema
    stream = sinks.read_table_stream(spark, scored_path, schema)
    sinks.run_complete(monitors.prediction_counts(stream), out, checkpoint)
    return _published(spark, out, monitors.prediction_counts(spark.createDataFrame([], schema)))


def _published(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """The last complete result a monitor published, or its value on no input."""
    found = sinks.read_published(spark, path)
    return empty if found is None else found


def view_of_stream(spark: SparkSession, scored_path: str, out: str, checkpoint: str, view: str = "predicted_anomalies") -> DataFrame:
    """Register the scored stream as ``view`` and run ``SELECT *`` over it as a stream."""
    schema = spark.read.parquet(scored_path).schema
    sinks.read_table_stream(spark, scored_path, schema).createOrReplaceTempView(view)
    sinks.run_to_parquet(spark.sql(f"SELECT * FROM {view}"), out, checkpoint)
    return sinks.read_committed(spark, out)


def hourly_report_from_table(spark: SparkSession, scored_path: str, more_than: int = 2) -> DataFrame:
    """Device-hours with more than ``more_than`` distinct flagged times, from a committed snapshot."""
    from pulsewatch.operators.reports import device_hour_report

    flagged = sinks.read_committed(spark, scored_path).where(F.col("prediction") == -1)
    return device_hour_report(flagged, "timestamp", more_than)


def json_sink_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Labelled readings written as gzip JSON lines per batch and read back."""
    from pulsewatch.plans.readings import labelled_readings
    from pulsewatch.session import new_work_dir

    return json_sink(spark, labelled_readings(spark, root), out_dir or new_work_dir(spark, "json-sink"))


# Reference SQL (DuckDB) for the file inventory, over the landed lines table.
LANDED_FILE_INVENTORY_SQL = """
SELECT file_name, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE length(line) > 0)::BIGINT AS records,
       max(octet_length(encode(line)))::BIGINT AS max_line_bytes
FROM landing_lines
GROUP BY file_name
"""

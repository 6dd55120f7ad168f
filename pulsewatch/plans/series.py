"""Series jobs: planted spikes, windows, autoencoder scoring and training."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions.times import parse_reading_time
from pulsewatch.operators import autoencoder as ae
from pulsewatch.operators import sequences
from pulsewatch.operators.quantiles import exact_quantile
from pulsewatch.operators.registry import promote, stage_holder
from pulsewatch.operators.stored_models import load_model, store_model
from pulsewatch.plans.common import materialize
from pulsewatch.plans.readings import labelled_readings
from pulsewatch.session import new_work_dir
from pulsewatch.sources.tables import read_table

AE_NAME = "autoencoder_series"
DEVICE_AE_NAME = "autoencoder_devices"
WINDOW = 10
EPOCHS = 100
LEARNING_RATE = 1e-3


def series_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "series_points", ["series_id", "pos", "value"])


def spiked_points(spark: SparkSession, root: str) -> DataFrame:
    return sequences.add_offsets(
        series_points(spark, root), read_table(spark, root, "spike_offsets", ["series_id", "pos", "delta"])
    )


def stored_layers(spark: SparkSession, root: str, version: int, name: str = AE_NAME):
    df = read_table(spark, root, "ae_weights").where((F.col("model_name") == name) & (F.col("version") == version))
    return ae.layers_from_frame(df.dropDuplicates(["layer"]))


def production_layers(spark: SparkSession, root: str):
    """The production autoencoder's layers, resolved once."""
    return stored_layers(spark, root, stage_holder(spark, root, AE_NAME))


def inject_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Series points with the planted offsets added."""
    return spiked_points(spark, root).select("series_id", "pos", "value")


def sliding_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping windows of ten consecutive points per series, stride one."""
    return sequences.sliding_windows(series_points(spark, root), size=WINDOW)


def _errors(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    windows = sequences.sliding_windows(points if points is not None else series_points(spark, root), size=WINDOW)
    return ae.reconstruct(windows, production_layers(spark, root))


def autoencoder_reconstruct(spark: SparkSession, root: str) -> DataFrame:
    """Every window reconstructed by the production autoencoder."""
    return _errors(spark, root).select("series_id", "pos", "reconstruction")


def reconstruction_error(spark: SparkSession, root: str) -> DataFrame:
    """Every window's mean squared reconstruction error under the production autoencoder."""
    return _errors(spark, root).select("series_id", "pos", "error")


def error_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per series: windows, mean error, sample deviation and mean + 2 deviations."""
    return sequences.error_stats(_errors(spark, root))


def error_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Reconstruction errors counted in 50 equal-width bins, for the error chart."""
    errors = materialize(spark, _errors(spark, root).select("error"), "errors")
    return sequences.histogram(errors, "error", bins)


def flag_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Windows whose error is strictly above their series' mean + 2 deviations."""
    flagged = sequences.flag_above(_errors(spark, root))
    return flagged.select("series_id", "pos", "end_pos", "error", "threshold")


def locate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The series points at which flagged windows start."""
    flagged = flag_sequences(spark, root).select("series_id", "pos")
    return series_points(spark, root).join(flagged, on=["series_id", "pos"], how="left_semi")


def score_latest_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each series' most recent window, reconstructed by the production autoencoder."""
    windows = sequences.sliding_windows(series_points(spark, root), size=WINDOW)
    latest = windows.groupBy("series_id").agg(F.max_by(F.struct("pos", "sequence"), "pos").alias("w"))
    latest = latest.select("series_id", "w.pos", "w.sequence")
    return ae.reconstruct(latest, production_layers(spark, root)).select("series_id", "pos", "reconstruction", "error")


def series_anomaly_job(spark: SparkSession, root: str) -> DataFrame:
    """Plant spikes, cut windows, score them with the production autoencoder, return flagged starts."""
    scored = _errors(spark, root, spiked_points(spark, root))
    flagged = sequences.flag_above(scored)
    return flagged.select("series_id", "pos", F.col("sequence")[0].alias("value"), "error", "threshold")


def _training_windows(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    windows = sequences.sliding_windows(points if points is not None else series_points(spark, root), size=WINDOW)
    stored = materialize(spark, windows, "windows")
    # Each epoch is one job over these rows; a few hundred thousand windows
    # per task keeps per-task overhead small at any size.
    parts = max(1, -(-stored.count() // 200_000))
    return stored.coalesce(parts).persist()


def _fit_from_stored(spark: SparkSession, root: str, epochs: int = 100):
    windows = _training_windows(spark, root)
    try:
        return ae.train(windows, stored_layers(spark, root, 1), epochs=epochs)
    finally:
        windows.unpersist()


def autoencoder_fit(spark: SparkSession, root: str) -> DataFrame:
    """Layers after 100 full-batch Adam epochs from the stored version-1 weights."""
    layers, _ = _fit_from_stored(spark, root)
    return ae.layers_frame(spark, layers)


def autoencoder_run_record(spark: SparkSession, root: str, registry: str | None = None) -> DataFrame:
    """Train as in :func:`autoencoder_fit`, store the model with a record of the run, and return the record."""
    windows = _training_windows(spark, root)
    try:
        layers = stored_layers(spark, root, 1)
        if not windows.isEmpty():
            layers, _ = ae.train(windows, layers, epochs=EPOCHS, lr=LEARNING_RATE)
        _, path = _store(spark, root, registry, windows, layers)
        return _record_run(spark, path, ae.reconstruct(windows, layers))
    finally:
        windows.unpersist()


def _store(
    spark: SparkSession, root: str, registry: str | None, windows: DataFrame, layers, name: str = AE_NAME
) -> tuple[int, str]:
    """Store trained layers as the next version, with mean + 2 deviations of their errors as its threshold."""
    threshold = ae.reconstruct(windows, layers).agg(F.avg("error") + 2 * F.stddev_samp("error")).first()[0]
    return store_model(spark, root, registry or new_work_dir(spark, "registry"), name, ae.AutoencoderModel(layers, threshold))


def autoencoder_promote_score_job(spark: SparkSession, root: str, registry: str | None = None) -> DataFrame:
    """Retrain the series autoencoder, make it the production version, and score all windows with it.

    Training is that of :func:`autoencoder_fit`.  The scoring model is found by
    name and stage alone, through the same call that finds forests.  A
    version trained on a single window has no threshold and flags nothing.
    """
    registry = registry or new_work_dir(spark, "registry")
    windows = _training_windows(spark, root)
    try:
        layers = stored_layers(spark, root, 1)
        if not windows.isEmpty():
            layers, _ = ae.train(windows, layers, epochs=EPOCHS, lr=LEARNING_RATE)
        version, _ = _store(spark, root, registry, windows, layers)
    finally:
        windows.unpersist()
    promote(spark, root, registry, AE_NAME, version)

    model = load_model(spark, root, AE_NAME, registry=registry)
    return model.transform(windows).select(
        "series_id", "pos", F.lit(model.version).cast("bigint").alias("version"), F.lit(model.threshold).cast("double").alias("threshold"),
        "error", F.coalesce("prediction", F.lit(1.0)).alias("prediction"),
    )


def _record_run(spark: SparkSession, path: str, scored: DataFrame) -> DataFrame:
    """Write training parameters and error statistics to a model's folder and read them back."""
    deviation = F.stddev_samp("error")
    record = scored.agg(
        F.lit(EPOCHS).alias("epochs"),
        F.lit(LEARNING_RATE).alias("learning_rate"),
        F.lit("Adam").alias("optimizer"),
        F.count(F.lit(1)).alias("windows"),
        F.avg("error").alias("losses_mean"),
        deviation.alias("losses_std"),
        (F.avg("error") + 2 * deviation).alias("threshold"),
    )
    record.write.mode("overwrite").parquet(os.path.join(path, "run"))
    return spark.read.parquet(os.path.join(path, "run"))


def training_history(spark: SparkSession, root: str) -> DataFrame:
    """Whole-data training loss at every tenth epoch."""
    _, history = _fit_from_stored(spark, root)
    rows = [(e // 10 - 1, e, round(loss, 6)) for e, loss in history]
    return spark.createDataFrame(rows, "step int, epoch int, loss double")


def autoencoder_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the production autoencoder with its signature, reload it from the folder, reconstruct."""
    path = path or new_work_dir(spark, "ae-model")
    ae.save(spark, production_layers(spark, root), path, WINDOW)
    layers, meta = ae.load(spark.newSession(), path)
    windows = sequences.sliding_windows(series_points(spark, root), size=meta["window_size"])
    return ae.reconstruct(windows, layers, error_col=None).select("series_id", "pos", "reconstruction")


def autoencoder_series_job(spark: SparkSession, root: str, registry: str | None = None, seed: int = 0) -> DataFrame:
    """Train a fresh autoencoder on windows of spiked series, store it, and flag windows.

    Weights start from a seeded uniform draw; the loss is logged every tenth
    epoch; windows above their series' mean + 2 deviations are returned
    with the stored model's path.
    """
    windows = _training_windows(spark, root, spiked_points(spark, root))
    layers, history = ae.train(windows, ae.init_layers([WINDOW, 5, 2, 5, WINDOW], seed=seed), epochs=EPOCHS, lr=LEARNING_RATE)
    _, path = _store(spark, root, registry, windows, layers)
    windows.unpersist()
    scored = ae.reconstruct(windows, layers)
    _record_run(spark, path, scored)
    flagged = sequences.flag_above(scored)
    final_loss = history[-1][1] if history else None
    return flagged.select(
        "series_id", "pos", "end_pos", "error", "threshold",
        F.lit(final_loss).alias("final_loss"), F.lit(path).alias("model_path"),
    )


def device_autoencoder_job(spark: SparkSession, root: str, registry: str | None = None) -> DataFrame:
    """Flag runs of ten readings that an autoencoder trained on all devices can't rebuild, to catch lasting faults without labels.

    The series are calories per mile of each device in time order, divided by
    the median of all devices.  Training starts from the stored first weights.
    The model is stored with that median and its threshold, mean + 2
    deviations of all windows' errors.
    """
    ratio = (F.col("signal_1") / F.col("signal_2")).alias("ratio")
    place = F.struct(parse_reading_time("timestamp").alias("ts"), "row_id").alias("pos")
    readings = labelled_readings(spark, root).where("signal_1 > 0 AND signal_2 > 0")
    usable = materialize(spark, readings.select(F.col("device_id").alias("series_id"), place, ratio).where("pos.ts IS NOT NULL"), "ratios")
    median = exact_quantile(usable, "ratio", 0.5)
    windows = _training_windows(spark, root, usable.select("series_id", "pos", (F.col("ratio") / F.lit(median)).alias("value")))
    try:
        layers = stored_layers(spark, root, 1)
        if not windows.isEmpty():
            layers, _ = ae.train(windows, layers, epochs=EPOCHS, lr=LEARNING_RATE)
        _, path = _store(spark, root, registry, windows, layers, DEVICE_AE_NAME)
    finally:
        windows.unpersist()
    threshold = ae.AutoencoderModel.load(spark, path).threshold
    scale = spark.createDataFrame([(median, threshold)], "median_ratio double, threshold double")
    scale.write.mode("overwrite").parquet(os.path.join(path, "scale"))
    scored = ae.reconstruct(windows, layers).withColumn("threshold", F.lit(threshold).cast("double"))
    return scored.where("error > threshold").select(
        "pos.row_id", F.col("end_pos.row_id").alias("end_row_id"), F.col("series_id").alias("device_id"), "error", "threshold"
    )


# Reference SQL (DuckDB) for planted spikes and windows; tests compare with it.
SPIKED_POINTS_SQL = """
SELECT p.series_id, p.pos, p.value + coalesce(o.delta, 0.0) AS value
FROM series_points p
LEFT JOIN (SELECT series_id, pos, sum(delta) AS delta FROM spike_offsets GROUP BY series_id, pos) o
  USING (series_id, pos)
"""

SERIES_WINDOWS_SQL = """
WITH w AS (
  SELECT series_id, pos, lead(pos, 9) OVER s AS end_pos, lead(pos, 10) OVER s AS next_pos,
         [value, lead(value, 1) OVER s, lead(value, 2) OVER s, lead(value, 3) OVER s, lead(value, 4) OVER s,
          lead(value, 5) OVER s, lead(value, 6) OVER s, lead(value, 7) OVER s, lead(value, 8) OVER s,
          lead(value, 9) OVER s] AS sequence
  FROM series_points
  WINDOW s AS (PARTITION BY series_id ORDER BY pos))
SELECT series_id, pos, end_pos, sequence FROM w
WHERE next_pos IS NOT NULL AND list_count(sequence) = 10
"""

"""Isolation-forest jobs: scoring with stored versions, fitting, evaluation, reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions.times import parse_reading_time
from pulsewatch.operators import reports
from pulsewatch.operators.iforest import (
    IsolationForest,
    IsolationForestModel,
    calibrate_threshold,
    load_stored_forest,
)
from pulsewatch.operators.quantiles import approx_quantile, exact_quantile
from pulsewatch.operators.reasons import flag_reasons
from pulsewatch.operators.registry import current_stages, promote, stage_holder
from pulsewatch.operators.rescue import parse_json_lines, recover_numbers
from pulsewatch.operators.sampling import train_test_split
from pulsewatch.operators.signature import conform
from pulsewatch.operators.stored_models import load_model, store_model
from pulsewatch.operators.verdicts import verdict
from pulsewatch.plans.common import materialize
from pulsewatch.plans.readings import feature_projection, labelled_readings, landing_lines, raw_readings
from pulsewatch.session import new_work_dir
from pulsewatch.sources.landed import READING_FIELDS
from pulsewatch.sources.tables import read_table

FOREST_NAME = "iforest_readings"
RATIO_FOREST_NAME = "iforest_step_ratios"
CONTAMINATION = 0.005


def current_model_stages(spark: SparkSession, root: str) -> DataFrame:
    """The stage each stored model version holds now, from the stage-change log."""
    return current_stages(read_table(spark, root, "model_versions"), read_table(spark, root, "stage_events"))


def production_forest(
    spark: SparkSession, root: str, name: str = FOREST_NAME, registry: str | None = None
) -> IsolationForestModel:
    """The forest version currently in production, resolved once."""
    return load_model(spark, root, name, registry=registry)


def _with_epoch(df: DataFrame) -> DataFrame:
    from pulsewatch.functions.times import epoch_seconds

    return df.withColumn("epoch", epoch_seconds(parse_reading_time("timestamp")))


def score_production(spark: SparkSession, root: str) -> DataFrame:
    """Labelled readings with ``score`` and ``prediction`` from the production forest."""
    model = production_forest(spark, root)
    df = _with_epoch(labelled_readings(spark, root))
    conform(df, model.feature_names)
    return model.transform(df)


def batch_score_production(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled reading scored by the production forest: score and verdict."""
    return score_production(spark, root).select("row_id", "score", "prediction")


def conform_to_signature(spark: SparkSession, root: str) -> DataFrame:
    """Feature columns checked and ordered against the production forest's signature."""
    name = FOREST_NAME
    info = read_table(spark, root, "model_versions").where(
        (F.col("model_name") == name) & (F.col("version") == stage_holder(spark, root, name))
    ).select("feature_names").first()
    return conform(feature_projection(spark, root), list(info["feature_names"]), keep=["row_id"])


def forest_versions(spark: SparkSession, root: str) -> list[int]:
    rows = (
        read_table(spark, root, "model_versions")
        .where(F.col("kind") == "iforest")
        .where(F.col("model_name") == FOREST_NAME)
        .select("version")
        .distinct()
        .orderBy("version")
        .collect()
    )
    return [int(r[0]) for r in rows]


def _scored_by_all_versions(spark: SparkSession, root: str) -> DataFrame:
    """Labelled readings once per stored forest version, with its score and verdict, from one scan."""
    df = _with_epoch(labelled_readings(spark, root))
    columns, versions = labelled_readings(spark, root).columns, forest_versions(spark, root)
    for v in versions:
        df = load_stored_forest(spark, root, FOREST_NAME, v).transform(df, f"score_{v}", f"prediction_{v}")
    verdicts = [
        F.struct(F.lit(v).cast("bigint").alias("version"), F.col(f"score_{v}").alias("score"), F.col(f"prediction_{v}").alias("prediction"))
        for v in versions
    ]
    return df.select(*columns, F.inline(F.array(*verdicts)))


def iforest_predict(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled reading scored by every stored forest version."""
    return _scored_by_all_versions(spark, root).select("version", "row_id", "score", "prediction")


def compare_forest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each stored forest version ranked by how well it finds the injected anomalies."""
    return reports.detection_summary(_scored_by_all_versions(spark, root).select("version", "anomaly", "prediction"), ["version"])


def forest_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Score quantiles and flagged share per forest version and batch, to see drift before a promotion."""
    flagged = F.count(F.when(F.col("prediction") == -1, 1)).alias("flagged")
    scores = _scored_by_all_versions(spark, root).groupBy("version", "batch_id", "score").agg(F.count(F.lit(1)).alias("n"), flagged)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p995": 0.995}
    report = reports.score_distribution(materialize(spark, scores, "score-counts"), ["version", "batch_id"], quantiles)
    latest = labelled_readings(spark, root).agg(F.max("batch_id")).first()[0]
    return report.select(
        "version", "batch_id", (F.col("batch_id") == F.lit(latest)).alias("latest"), "scored", *quantiles, "above", "share_above"
    )


def anomaly_incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Flagged readings of a device joined into incidents, so that one fault gives one alert."""
    flagged = score_production(spark, root).where("prediction = -1")
    return reports.incidents(flagged.select("device_id", parse_reading_time("timestamp").alias("ts"), "score"))


def _threshold_row(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.agg(
        F.count(F.lit(1)).alias("scored"),
        F.lit(float(threshold)).alias("threshold"),
        F.count(F.when(F.col("score") > F.lit(float(threshold)), 1)).alias("flagged"),
    )


def iforest_threshold(spark: SparkSession, root: str, contamination: float = CONTAMINATION) -> DataFrame:
    """The exact score cut-off flagging ``contamination`` of labelled readings, and the count flagged."""
    scores = materialize(spark, score_production(spark, root).select("score").where("score IS NOT NULL"), "scores")
    return _threshold_row(scores, exact_quantile(scores, "score", 1.0 - contamination))


def approx_forest_threshold(spark: SparkSession, root: str, contamination: float = CONTAMINATION) -> DataFrame:
    """The same cut-off from a one-pass sketch, within 0.001 x n in rank."""
    scores = materialize(spark, score_production(spark, root).select("score").where("score IS NOT NULL"), "scores")
    return _threshold_row(scores, approx_quantile(scores, "score", 1.0 - contamination, rank_error=0.001))


def attach_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows with the production forest's verdict beside the label."""
    out = score_production(spark, root)
    return out.select(*[c for c in labelled_readings(spark, root).columns], "prediction")


def filter_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Labelled readings the production forest predicts anomalous."""
    out = score_production(spark, root).where(F.col("prediction") == -1)
    return out.select("row_id", "device_id", "timestamp", "score", "anomaly")


def flag_reason_report(spark: SparkSession, root: str) -> DataFrame:
    """For every flagged labelled reading, the feature that made it stand out most, so that an alert says where to look.

    A feature's usual value is its median over all scored readings.
    """
    model = production_forest(spark, root)
    scored = model.transform(_with_epoch(labelled_readings(spark, root))).where("score IS NOT NULL")
    features = [F.col(name).cast("double").alias(name) for name in model.feature_names]
    scored = materialize(spark, scored.select("row_id", "device_id", "score", "prediction", *features), "scored")
    usual = {name: exact_quantile(scored, name, 0.5) for name in model.feature_names}
    reasons = flag_reasons(scored.where("prediction = -1"), model, usual)
    return reasons.select("row_id", "device_id", "score", "reason", "score_without", "explained")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Production verdicts against injected labels: per-class and averaged metrics."""
    return reports.classification_report(score_production(spark, root), label="anomaly", prediction="prediction")


def device_anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per device: readings, flagged, labelled anomalous, first and last flag time."""
    df = score_production(spark, root).withColumn("ts", parse_reading_time("timestamp"))
    flagged = F.col("prediction") == -1
    return df.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(flagged, 1)).alias("flagged"),
        F.count(F.when(F.col("anomaly") == -1, 1)).alias("labelled"),
        F.min(F.when(flagged, F.col("ts"))).alias("first_flagged"),
        F.max(F.when(flagged, F.col("ts"))).alias("last_flagged"),
    )


def write_scored_table(spark: SparkSession, root: str, path: str | None = None) -> str:
    """Score labelled readings with the production forest into a Parquet table."""
    path = path or new_work_dir(spark, "scored")
    score_production(spark, root).write.mode("overwrite").parquet(path)
    return path


def production_anomaly_report(spark: SparkSession, root: str, more_than: int = 2) -> DataFrame:
    """Device-hours with more than two distinct flagged reading times, from the scored table."""
    scored = spark.read.parquet(write_scored_table(spark, root))
    flagged = scored.where(F.col("prediction") == -1).withColumn("ts", parse_reading_time("timestamp"))
    return reports.device_hour_report(flagged, "ts", more_than)


def order_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """The production report with a stable 1-based position by hour, then device."""
    return reports.rank_by_hour(materialize(spark, production_anomaly_report(spark, root), "anomaly-report"))


def device_anomaly_series(spark: SparkSession, root: str) -> DataFrame:
    """The production report as one time-ordered series of hourly counts per device."""
    return reports.device_series(production_anomaly_report(spark, root))


def batch_score_udf(spark: SparkSession, root: str) -> DataFrame:
    """Raw landed readings scored directly, raw measures mapped onto the model's signals."""
    scored = score_raw_readings(raw_readings(spark, root), production_forest(spark, root))
    return scored.select("reading_id", "source_file", "score", "prediction")


def score_raw_readings(raw: DataFrame, model: IsolationForestModel) -> DataFrame:
    """``raw`` readings with the measures under the model's signal names, ``score`` and ``prediction``."""
    signals = raw.withColumnsRenamed({"calories_burnt": "signal_1", "miles_walked": "signal_2", "num_steps": "signal_3"})
    return model.transform(_with_epoch(signals.withColumn("signal_3", F.col("signal_3").cast("double"))))


def model_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the production forest to a folder, reload it in a new session, and score."""
    path = path or new_work_dir(spark, "forest-model")
    production_forest(spark, root).save(spark, path)
    other = spark.newSession()
    reloaded = IsolationForestModel.load(other, path)
    df = _with_epoch(labelled_readings(other, root))
    return reloaded.transform(df).select("row_id", "score", "prediction")


def _fit_input(spark: SparkSession, root: str) -> DataFrame:
    return _with_epoch(labelled_readings(spark, root))


def iforest_fit(spark: SparkSession, root: str, num_trees: int = 1000, sample_size: int = 256, seed: int = 42) -> DataFrame:
    """A new forest grown from labelled reading features, as node rows."""
    est = IsolationForest(num_trees=num_trees, sample_size=sample_size, seed=seed, key=["row_id"])
    nodes, _ = est.fit_nodes(_fit_input(spark, root))
    return nodes


def iforest_grow(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A 50-tree forest grown by 50 more; equal to fitting 100 trees at once."""
    df = _fit_input(spark, root)
    est = IsolationForest(num_trees=50, seed=seed, key=["row_id"])
    first, _ = est.fit_nodes(df)
    more, _ = est.fit_nodes(df, first_tree=50, num_trees=50)
    return first.unionByName(more)


def _fit_and_score(forest: IsolationForest, split: DataFrame) -> tuple[IsolationForestModel, DataFrame]:
    """A forest fitted and calibrated on the training rows of ``split``, and all rows with its scores and verdicts.

    Every row is scored once; threshold, metrics and results read the stored scores.
    """
    spark = split.sparkSession
    model = forest.fit(split.where("split = 'train'"), calibrate=False)
    scored = materialize(spark, split.withColumn("score", model.score_column(spark)), "scored-split")
    model.threshold = exact_quantile(scored.where("split = 'train'"), "score", 1.0 - forest.contamination)
    return model, scored.withColumn("prediction", verdict(F.col("score"), model.threshold))


def _evaluate(parts: dict[str, DataFrame]) -> DataFrame:
    """Metrics per class for each named part, whose rows have verdicts."""
    out = None
    for name, part in parts.items():
        rep = reports.classification_report(part, label="anomaly").withColumn("split", F.lit(name))
        out = rep if out is None else out.unionByName(rep)
    return out


def _both_splits(scored: DataFrame) -> dict[str, DataFrame]:
    return {name: scored.where(F.col("split") == name) for name in ("train", "test")}


def evaluate_forest_holdout(spark: SparkSession, root: str, num_trees: int = 1000) -> DataFrame:
    """Fit on the training split of all labelled readings; metrics on both splits."""
    df = _fit_input(spark, root)
    split = train_test_split(df, test_size=0.25, key=["row_id"], seed=123)
    split = materialize(spark, split, "split")
    model, scored = _fit_and_score(IsolationForest(num_trees=num_trees, contamination=CONTAMINATION, seed=42, key=["row_id"]), split)
    return _evaluate(_both_splits(scored))


def train_forest_job(spark: SparkSession, root: str, registry: str | None = None, num_trees: int = 1000) -> DataFrame:
    """Fit a forest on the first labelled batch, evaluate it, and store it as a new version.

    The model folder ``<registry>/<name>/<version>`` holds the trees, the
    settings and the input signature; the result is the evaluation with the
    stored version and path on every row.
    """
    df = _fit_input(spark, root)
    first = df.agg(F.min("batch_id")).first()[0]
    batch = df.where(F.col("batch_id") == first)
    split = materialize(spark, train_test_split(batch, test_size=0.25, key=["row_id"], seed=123), "split")
    model, scored = _fit_and_score(IsolationForest(num_trees=num_trees, contamination=CONTAMINATION, seed=42, key=["row_id"]), split)
    registry = registry or new_work_dir(spark, "registry")
    version, path = store_forest(spark, root, registry, model, FOREST_NAME, _evaluate(_both_splits(scored)))
    return spark.read.parquet(os.path.join(path, "evaluation")).withColumns(
        {"version": F.lit(version).cast("bigint"), "model_path": F.lit(path), "threshold": F.lit(model.threshold)}
    )


def store_forest(
    spark: SparkSession, root: str, registry: str, model: IsolationForestModel, name: str, evaluation: DataFrame
) -> tuple[int, str]:
    """Save a forest with its signature and ``evaluation`` as the next version of ``name``; returns version and folder."""
    version, path = store_model(spark, root, registry, name, model)
    evaluation.write.mode("overwrite").parquet(os.path.join(path, "evaluation"))
    return version, path


def retrain_promote_score_job(
    spark: SparkSession, root: str, registry: str | None = None, num_trees: int = 1000
) -> DataFrame:
    """Fit a forest on the training rows, make it the production version, and score all labelled readings with it.

    The scoring model is found by name and stage alone, as every other job
    finds it.  Metrics on both splits are stored in the model's folder.
    """
    registry = registry or new_work_dir(spark, "registry")
    split = materialize(spark, train_test_split(_fit_input(spark, root), test_size=0.25, key=["row_id"], seed=123), "split")
    model, scored = _fit_and_score(IsolationForest(num_trees=num_trees, contamination=CONTAMINATION, seed=42, key=["row_id"]), split)
    version, _ = store_forest(spark, root, registry, model, FOREST_NAME, _evaluate(_both_splits(scored)))
    promote(spark, root, registry, FOREST_NAME, version)

    model = load_model(spark, root, FOREST_NAME, registry=registry)
    return model.transform(split).select(
        "row_id", "split", F.lit(model.version).cast("bigint").alias("version"), F.lit(model.threshold).alias("threshold"), "score", "prediction"
    )


def with_step_ratios(df: DataFrame) -> DataFrame:
    """Add calories and miles per step; both are null unless all signals are present and there are steps."""
    walked = F.col("signal_1").isNotNull() & F.col("signal_2").isNotNull() & (F.col("signal_3") > 0)
    per_step = lambda signal: F.when(walked, F.col(signal) / F.col("signal_3"))
    return df.withColumns({"calories_per_step": per_step("signal_1"), "miles_per_step": per_step("signal_2")})


def ratio_forest_job(spark: SparkSession, root: str, registry: str | None = None, num_trees: int = 1000) -> DataFrame:
    """Score labelled readings with a forest on calories and miles per step.

    An injected anomaly keeps plausible signals but not their proportion, so
    this forest finds what the production forest misses.  Metrics of both on
    the same test rows are stored in the model's folder.
    """
    registry = registry or new_work_dir(spark, "registry")
    features = ["calories_per_step", "miles_per_step"]
    rows = with_step_ratios(train_test_split(_fit_input(spark, root), test_size=0.25, key=["row_id"], seed=123))
    split = materialize(spark, rows, "split")
    forest = IsolationForest(features, num_trees, contamination=CONTAMINATION, seed=42, key=["row_id"])
    model, scored = _fit_and_score(forest, split)
    test = "split = 'test' AND calories_per_step IS NOT NULL"
    compared = _evaluate({
        RATIO_FOREST_NAME: scored.where(test),
        FOREST_NAME: production_forest(spark, root).transform(split.where(test)),
    })
    store_forest(spark, root, registry, model, RATIO_FOREST_NAME, compared.withColumnRenamed("split", "model"))
    return scored.select("row_id", "split", *features, F.lit(model.threshold).alias("threshold"), "score", "prediction")


def rescued_reading_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Landed readings whose device or signals arrived as text, with those numbers recovered and scored."""
    model = production_forest(spark, root)
    lines = landing_lines(spark, root).where(F.length("line") > 0)
    types = {"device_id": "bigint", "signal_1": "double", "signal_2": "double", "signal_3": "int"}
    parsed = parse_json_lines(lines, READING_FIELDS, keep_map=True).withColumn("signal_3", F.col("signal_3").try_cast("int"))
    found = recover_numbers(parsed, types).where(F.size("recovered") > 0)
    readings = model.transform(_with_epoch(found)).withColumn("timestamp", parse_reading_time("timestamp"))
    return readings.select("file_name", "line_no", "recovered", "timestamp", *types, "score", "prediction")


# Reference SQL (DuckDB) for the stage resolution; tests compare with it.
CURRENT_MODEL_STAGES_SQL = """
WITH ev AS (
  SELECT e.event_id, e.model_name, e.version, lower(trim(e.stage)) AS stage, e.changed_at
  FROM stage_events e
  WHERE EXISTS (SELECT 1 FROM model_versions v WHERE v.model_name = e.model_name AND v.version = e.version)),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY changed_at DESC, event_id DESC) AS rn
    FROM ev) WHERE rn = 1),
displaced AS (
  SELECT l.model_name, l.version, min(p.changed_at) AS archived_at
  FROM last l JOIN ev p
    ON p.model_name = l.model_name AND p.version <> l.version AND p.stage = 'production'
   AND (p.changed_at > l.changed_at OR (p.changed_at = l.changed_at AND p.event_id > l.event_id))
  WHERE l.stage = 'production'
  GROUP BY l.model_name, l.version)
SELECT l.model_name, l.version,
       CASE WHEN d.archived_at IS NULL THEN l.stage ELSE 'archived' END AS stage,
       coalesce(d.archived_at, l.changed_at) AS changed_at
FROM last l LEFT JOIN displaced d USING (model_name, version)
"""

# The stored forests' signature is (signal_1, signal_2, signal_3, epoch).
SIGNATURE_FEATURES_SQL = """
SELECT row_id, CAST(signal_1 AS DOUBLE) AS signal_1, CAST(signal_2 AS DOUBLE) AS signal_2,
       CAST(signal_3 AS DOUBLE) AS signal_3,
       CAST(floor(epoch_us(CASE WHEN regexp_matches(timestamp,
            '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,6}$')
            THEN try_strptime(rpad(timestamp, 26, '0'), '%Y-%m-%d %H:%M:%S.%f') END) / 1000000) AS DOUBLE) AS epoch
FROM labelled_readings
"""

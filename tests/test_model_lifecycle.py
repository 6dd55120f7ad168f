"""Training, promotion and scoring as one path, and streams that keep running."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from pulsewatch.operators.registry import next_version, promote, stage_holder
from pulsewatch.operators.rescue import parse_json_lines, recover_numbers
from pulsewatch.plans import forest, landing, series
from pulsewatch.sources.landed import READING_FIELDS
from pulsewatch.streaming import files


def _land(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    hidden = os.path.join(folder, f".{name}")
    with open(hidden, "wb") as out:
        out.write(gzip.compress("".join(f"{r}\n" for r in records).encode()))
    os.replace(hidden, os.path.join(folder, name))


def _reading(steps, **more):
    """A made-up reading as a JSON line."""
    return json.dumps({"timestamp": "2025-03-02 10:00:00.5", "device_id": 7, "signal_1": steps / 20, "signal_2": steps / 2000,
                       "signal_3": steps, "anomaly": 1, **more})


def test_a_trained_version_is_promoted_and_then_scores(spark, sf0001, tmp_dir):
    before = stage_holder(spark, sf0001, forest.FOREST_NAME)
    version = next_version(spark, sf0001, forest.FOREST_NAME)
    rows = forest.retrain_promote_score_job(spark, sf0001, tmp_dir, num_trees=40).toPandas()
    assert len(rows) == spark.read.parquet(f"{sf0001}/labelled_readings.parquet").count()
    assert set(rows.version) == {version} and version != before
    assert stage_holder(spark, sf0001, forest.FOREST_NAME) == before
    assert stage_holder(spark, sf0001, forest.FOREST_NAME, "archived", registry=tmp_dir) == before
    scored = rows.dropna(subset=["score"])
    assert ((scored.prediction == -1) == (scored.score > scored.threshold)).all()
    trained = scored[scored.split == "train"]
    assert (trained.prediction == -1).sum() <= 0.005 * len(trained) + 1
    assert next_version(spark, sf0001, forest.FOREST_NAME, tmp_dir) == version + 1
    promote(spark, sf0001, tmp_dir, forest.FOREST_NAME, before)
    assert stage_holder(spark, sf0001, forest.FOREST_NAME, registry=tmp_dir) == before
    with pytest.raises(LookupError):
        promote(spark, sf0001, tmp_dir, forest.FOREST_NAME, 999)


def test_ratios_find_injected_anomalies(spark, sf001, tmp_dir):
    rows = forest.ratio_forest_job(spark, sf001, tmp_dir, num_trees=200)
    labels = spark.read.parquet(f"{sf001}/labelled_readings.parquet").select("row_id", "anomaly", "signal_3")
    rows = rows.join(labels, "row_id").toPandas()
    assert rows[rows.signal_3 == 0].score.isna().all()
    injected = rows[(rows.anomaly == -1) & rows.score.notna()]
    assert (injected.prediction == -1).mean() >= 0.8
    report = spark.read.parquet(os.path.join(tmp_dir, forest.RATIO_FOREST_NAME, "1", "evaluation"))
    assert {r.model for r in report.select("model").distinct().collect()} == {forest.FOREST_NAME, forest.RATIO_FOREST_NAME}


def test_numbers_sent_as_text_are_recovered(spark):
    values = [
        ({"signal_3": "1234.5"}, ["signal_3"], (7, 1.0, 2.0, 1234)),
        ({"signal_3": "-0.9", "device_id": " 42 "}, ["device_id", "signal_3"], (42, 1.0, 2.0, 0)),
        ({"signal_1": "n/a"}, [], (7, None, 2.0, 3)),
        ({"signal_1": "1e2", "signal_2": "+5"}, ["signal_1"], (7, 100.0, None, 3)),
        ({"signal_3": "3000000000", "device_id": "1.5"}, [], (None, 1.0, 2.0, None)),
        ({"signal_1": "01", "signal_2": "1e999"}, [], (7, None, None, 3)),
        ({}, [], (7, 1.0, 2.0, 3)),
    ]
    base = {"device_id": 7, "signal_1": 1.0, "signal_2": 2.0, "signal_3": 3}
    lines = spark.createDataFrame([(i, json.dumps(base | v)) for i, (v, _, _) in enumerate(values)], "id long, line string")
    types = {"device_id": "bigint", "signal_1": "double", "signal_2": "double", "signal_3": "int"}
    parsed = parse_json_lines(lines, READING_FIELDS, keep_map=True).withColumn("signal_3", F.col("signal_3").try_cast("int"))
    rows = recover_numbers(parsed, types).orderBy("id").collect()
    assert [(r.recovered, (r.device_id, r.signal_1, r.signal_2, r.signal_3)) for r in rows] == [v[1:] for v in values]


def test_only_lines_with_text_numbers_are_recovered(spark, sf0001):
    found = forest.rescued_reading_recovery(spark, sf0001)
    assert found.where(F.size("recovered") == 0).isEmpty()
    assert found.where("signal_3 IS NOT NULL AND signal_1 IS NOT NULL AND signal_2 IS NOT NULL AND timestamp IS NOT NULL AND score IS NULL").isEmpty()


def test_files_are_scored_while_the_stream_runs(spark, sf0001, tmp_dir):
    land, out, state = (os.path.join(tmp_dir, p) for p in ("landing", "scored", "state"))
    _land(land, "part-0.json.gz", [_reading(1000), _reading(2000, extra="x")])
    query = landing.start_scoring(spark, sf0001, land, out, state, interval="200 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive and landing.sinks.read_committed(spark, out).count() == 2
        _land(land, "part-1.json.gz", [_reading(1500), "", "{broken"])
        query.processAllAvailable()
        assert landing.sinks.read_committed(spark, out).count() == 4
    finally:
        query.stop()
    _land(land, "part-2.json.gz", [_reading(900)])
    landing.stream_scoring(spark, sf0001, land, out, state)
    report = {r.file_name: (r.records, r.unscored, r.rescued) for r in landing.scored_file_report(spark, out).collect()}
    assert report == {"part-0.json.gz": (2, 0, 1), "part-1.json.gz": (2, 1, 1), "part-2.json.gz": (1, 0, 0)}


def test_schema_comes_from_the_first_file_and_keeps_case(spark, tmp_dir):
    _land(tmp_dir, "a.json.gz", ['{"n":1,"N":"x","mixed":1,"half":2}', '{"mixed":"y","half":2.5,"on":true,"none":null}', "junk"])
    _land(tmp_dir, "b.json.gz", ['{"later":1}'])
    schema = files.infer_schema(spark, tmp_dir)
    assert [(f.name, f.dataType.simpleString()) for f in schema] == [
        ("N", "string"), ("half", "double"), ("mixed", "string"), ("n", "bigint"), ("none", "string"), ("on", "boolean"), ("_rescued_data", "string")]


def test_run_record_matches_the_stored_model(spark, sf0001, tmp_dir):
    record = series.autoencoder_run_record(spark, sf0001, tmp_dir).first()
    version = next_version(spark, sf0001, series.AE_NAME)
    layers, meta = series.ae.load(spark, os.path.join(tmp_dir, series.AE_NAME, str(version)))
    assert meta["threshold"] == pytest.approx(record.threshold)
    errors = series.ae.reconstruct(series.sliding_sequences(spark, sf0001), layers).toPandas().error
    assert (record.epochs, record.learning_rate, record.optimizer, record.windows) == (100, 0.001, "Adam", len(errors))
    assert record.losses_mean == pytest.approx(errors.mean()) and record.losses_std == pytest.approx(errors.std())
    assert record.threshold == pytest.approx(errors.mean() + 2 * errors.std())


def test_ratio_forest_scores_every_row_once(spark, sf0001, tmp_dir, monkeypatch):
    scored = []
    score_column = forest.IsolationForestModel.score_column
    monkeypatch.setattr(
        forest.IsolationForestModel, "score_column", lambda model, *args: scored.append(tuple(model.feature_names)) or score_column(model, *args)
    )
    forest.ratio_forest_job(spark, sf0001, tmp_dir, num_trees=20).collect()
    assert scored.count(("calories_per_step", "miles_per_step")) == 1

"""One registry and one scoring call for every kind of model, and models as Pipeline stages."""

import os

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from pulsewatch.operators import autoencoder as ae
from pulsewatch.operators.iforest import IsolationForest
from pulsewatch.operators.ml_stages import AutoencoderStage, ForestStage, ReadingEpoch
from pulsewatch.operators.registry import next_version, promote, stage_holder
from pulsewatch.operators.stored_models import load_model, model_function, store_model
from pulsewatch.plans import forest, series


def test_a_trained_autoencoder_is_promoted_and_then_scores(spark, sf0001, tmp_dir):
    before, version = stage_holder(spark, sf0001, series.AE_NAME), next_version(spark, sf0001, series.AE_NAME)
    rows = series.autoencoder_promote_score_job(spark, sf0001, tmp_dir).toPandas()
    assert set(rows.version) == {version}
    assert stage_holder(spark, sf0001, series.AE_NAME, registry=tmp_dir) == version
    assert stage_holder(spark, sf0001, series.AE_NAME, "archived", tmp_dir) == before
    windows = series.sliding_sequences(spark, sf0001).toPandas()
    trained = ae.layers_from_frame(series.autoencoder_fit(spark, sf0001))
    x = np.stack(windows.sequence)
    errors = ((ae.forward(x, trained) - x) ** 2).mean(1)
    threshold = errors.mean() + 2 * errors.std(ddof=1)
    assert rows.threshold.to_numpy() == pytest.approx(threshold, abs=1e-9)
    both = windows.assign(expected=errors).merge(rows, on=["series_id", "pos"])
    assert len(both) == len(windows) == len(rows)
    assert both.error.to_numpy() == pytest.approx(both.expected.to_numpy(), abs=1e-9)
    assert ((rows.prediction == -1) == (rows.error > rows.threshold)).all()


def test_the_same_call_scores_readings_and_windows(spark, sf0001, tmp_dir):
    readings = forest.feature_projection(spark, sf0001)
    flag = model_function(spark, sf0001, forest.FOREST_NAME)
    flagged = {r.row_id for r in readings.where(flag("signal_1", "signal_2", "signal_3", "epoch") == -1).select("row_id").collect()}
    assert flagged == {r.row_id for r in forest.filter_anomalies(spark, sf0001).collect()}

    windows = series.sliding_sequences(spark, sf0001)
    rebuilt = model_function(spark, sf0001, series.AE_NAME, result="score")
    got = {(r.series_id, r.pos): r.e for r in windows.select("series_id", "pos", rebuilt("sequence").alias("e")).collect()}
    assert got == {(r.series_id, r.pos): r.error for r in series.reconstruction_error(spark, sf0001).collect()}

    stored = load_model(spark, sf0001, series.AE_NAME)
    version, _ = store_model(spark, sf0001, tmp_dir, series.AE_NAME, ae.AutoencoderModel(stored.layers, 0.5, "linear"))
    promote(spark, sf0001, tmp_dir, series.AE_NAME, version)
    found = load_model(spark, sf0001, series.AE_NAME, " Production ", tmp_dir)
    assert (found.version, found.threshold, found.activation) == (version, 0.5, "linear")
    with pytest.raises(ValueError, match="takes"):
        flag("signal_1")
    with pytest.raises(LookupError):
        load_model(spark, sf0001, "no such model")


def test_pipeline_equals_the_forest_and_reloads_in_a_new_session(spark, sf0001, tmp_dir):
    readings = forest.labelled_readings(spark, sf0001)
    stages = Pipeline(stages=[ReadingEpoch(), ForestStage(numTrees=30, keyCols=["row_id"])])
    Pipeline.load(_saved(stages, tmp_dir, "unfitted"))
    fitted = stages.fit(readings)
    prepared = ReadingEpoch().transform(readings)
    model = IsolationForest(num_trees=30, key=["row_id"]).fit(prepared)
    rows = lambda df: {r.row_id: (r.score, r.prediction) for r in df.select("row_id", "score", "prediction").collect()}
    expected = rows(model.transform(prepared))
    assert rows(fitted.transform(readings)) == expected

    reloaded = PipelineModel.load(_saved(fitted, tmp_dir, "fitted"))
    other = spark.newSession()
    assert rows(reloaded.transform(forest.labelled_readings(other, sf0001))) == expected
    assert reloaded.stages[1].getOrDefault("inputCols") == ["signal_1", "signal_2", "signal_3", "epoch"]


def _saved(stages, folder, name):
    path = os.path.join(folder, name)
    stages.write().overwrite().save(path)
    return path


def test_autoencoder_stage_rebuilds_negative_values_with_a_linear_output(spark, tmp_dir):
    chance = np.random.default_rng(2)
    waves = [(i, (np.sin(np.arange(6) + chance.uniform(0, 6)) - 0.5).tolist()) for i in range(300)] + [(300, None)]
    windows = spark.createDataFrame(waves, "id long, wave array<double>").repartition(2)
    train = lambda kind: AutoencoderStage("wave", [4], epochs=60, learningRate=0.05, activation=kind).fit(windows)
    relu, linear = train("relu"), train("linear")
    mean = lambda model: model.transform(windows).agg(F.avg("error")).first()[0]
    assert mean(linear) < 0.5 * mean(relu)
    again = type(linear).load(_saved(linear, tmp_dir, "stage"))
    rows = lambda model: [tuple(r) for r in model.transform(windows).select("id", "error", "prediction").orderBy("id").collect()]
    assert rows(again) == rows(linear) and rows(linear)[-1] == (300, None, None)

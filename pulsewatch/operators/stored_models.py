"""One way to find and apply a stored model, whatever its kind.

A caller names the model and the stage.  Which version holds that stage, where
it is stored and how it scores are looked up here, so scoring jobs keep running
unchanged while models are retrained and promoted.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pulsewatch.operators.autoencoder import AutoencoderModel, load_stored_autoencoder
from pulsewatch.operators.iforest import IsolationForestModel, load_stored_forest
from pulsewatch.operators.registry import PRODUCTION, next_version, register, stage_holder, version_info
from pulsewatch.operators.verdicts import verdict

StoredModel = IsolationForestModel | AutoencoderModel
LOADERS = {"iforest": load_stored_forest, "autoencoder": load_stored_autoencoder}


def load_model(
    spark: SparkSession, root: str, name: str, stage: str = PRODUCTION, registry: str | None = None, version: int | None = None
) -> StoredModel:
    """The version of ``name`` that holds ``stage`` (or the given ``version``); its attribute ``version`` says which it is."""
    version = stage_holder(spark, root, name, stage, registry) if version is None else version
    kind = version_info(spark, root, name, version, registry)["kind"]
    if kind not in LOADERS:
        raise ValueError(f"{name} v{version} is of the unknown kind {kind!r}")
    model = LOADERS[kind](spark, root, name, version, registry)
    model.version = version
    return model


def store_model(spark: SparkSession, root: str, registry: str, name: str, model: StoredModel) -> tuple[int, str]:
    """Save a model with its signature as the next version of ``name``; returns version and folder."""
    version = next_version(spark, root, name, registry)
    path = os.path.join(registry, name, str(version))
    model.save(spark, path)
    if isinstance(model, IsolationForestModel):
        settings = {"kind": "iforest", "num_trees": model.num_trees, "sample_size": model.sample_size}
    else:
        settings = {"kind": "autoencoder", "window_size": model.window_size}
    settings |= {"feature_names": model.feature_names, "threshold": model.threshold}
    register(spark, root, registry, name, version, path, settings)
    return version, path


def model_function(
    spark: SparkSession, root: str, name: str, stage: str = PRODUCTION, registry: str | None = None, result: str = "prediction"
) -> Callable[..., Column]:
    """A function of columns that applies a stored model: ``df.withColumn("prediction", f("signal_1", ...))``.

    It takes the columns of the model's signature in order: the features of a
    forest, or the window of an autoencoder.  ``result`` is ``prediction``
    (-1.0 for anomalies, else 1.0; null if the model has no threshold) or
    ``score``.  The model is read here, once, and reaches each worker once.
    """
    if result not in ("prediction", "score"):
        raise ValueError("result must be prediction or score")
    model = load_model(spark, root, name, stage, registry)

    def apply(*columns: str | Column) -> Column:
        if len(columns) != len(model.feature_names):
            raise ValueError(f"{name} takes {model.feature_names}, got {len(columns)} columns")
        given = [F.col(c) if isinstance(c, str) else c for c in columns]
        if isinstance(model, IsolationForestModel):
            given = [c.cast("double") for c in given]
        score = model.score_column(spark, given)
        return score if result == "score" else verdict(score, model.threshold)

    return apply

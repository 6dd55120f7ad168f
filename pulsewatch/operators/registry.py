"""Model versions and their stages, resolved from an append-only event log.

``model_versions`` lists stored versions; ``stage_events`` records stage
changes as they were entered by hand.  A version's stage is that of its latest
event (by time, then event id), with stage text trimmed and lower-cased.
Promoting a version to production archives the version that held production
until then.  Both tables are small, so nothing here needs special care for
scale; the resolved version is read once, before any data is scored.

A ``registry`` folder takes versions trained later: it holds further rows of
both tables and the model folders.  Wherever it is given, its rows count
beside the stored ones.  Numbering assumes one training job per model at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.sources.tables import read_table, table_path

PRODUCTION = "production"


def current_stages(versions: DataFrame, events: DataFrame) -> DataFrame:
    """One row per stored version with an event: ``model_name, version, stage, changed_at``."""
    known = versions.select("model_name", "version").distinct()
    ev = events.join(known, on=["model_name", "version"], how="left_semi").select(
        "model_name",
        "version",
        F.lower(F.trim("stage")).alias("stage"),
        "changed_at",
        "event_id",
    )
    latest = ev.groupBy("model_name", "version").agg(
        F.max(F.struct("changed_at", "event_id", "stage")).alias("last")
    )
    promotions = ev.where(F.col("stage") == PRODUCTION).select(
        "model_name",
        F.col("version").alias("p_version"),
        F.struct(F.col("changed_at").alias("changed_at"), F.col("event_id").alias("event_id")).alias("p_at"),
    )
    held = latest.where(F.col("last.stage") == PRODUCTION)
    displaced = (
        held.join(promotions, on="model_name", how="inner")
        .where(
            (F.col("p_version") != F.col("version"))
            & (F.col("p_at") > F.struct(F.col("last.changed_at"), F.col("last.event_id")))
        )
        .groupBy("model_name", "version")
        .agg(F.min("p_at").alias("archived_by"))
    )
    return (
        latest.join(displaced, on=["model_name", "version"], how="left")
        .select(
            "model_name",
            "version",
            F.when(F.col("archived_by").isNotNull(), F.lit("archived")).otherwise(F.col("last.stage")).alias("stage"),
            F.coalesce(F.col("archived_by.changed_at"), F.col("last.changed_at")).alias("changed_at"),
        )
    )


def _with_registry(spark: SparkSession, root: str, registry: str | None, name: str) -> DataFrame:
    stored = read_table(spark, root, name)
    if registry is None:
        return stored
    try:
        return stored.unionByName(read_table(spark, registry, name), allowMissingColumns=True)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return stored  # nothing registered yet


def model_versions(spark: SparkSession, root: str, registry: str | None = None) -> DataFrame:
    """All stored versions, with those of the registry."""
    return _with_registry(spark, root, registry, "model_versions")


def stage_events(spark: SparkSession, root: str, registry: str | None = None) -> DataFrame:
    """All stage changes, with those of the registry."""
    return _with_registry(spark, root, registry, "stage_events")


def next_version(spark: SparkSession, root: str, model_name: str, registry: str | None = None) -> int:
    """One above the greatest version of ``model_name``; 1 for a new name."""
    known = model_versions(spark, root, registry).where(F.col("model_name") == model_name)
    return int(known.agg(F.max("version")).first()[0] or 0) + 1


def register(
    spark: SparkSession, root: str, registry: str, model_name: str, version: int, model_path: str, settings: dict
) -> None:
    """List a saved model as a version; ``settings`` holds further columns of ``model_versions``."""
    stored = read_table(spark, root, "model_versions").schema
    known = {"model_name": model_name, "version": version, "run_id": uuid.uuid4().hex, **settings}
    columns = [
        (F.current_timestamp() if f.name == "created_at" else F.lit(known.get(f.name))).cast(f.dataType).alias(f.name)
        for f in stored
    ]
    row = spark.range(1).select(*columns, F.lit(model_path).alias("model_path"))
    row.write.mode("append").parquet(table_path(registry, "model_versions"))


def promote(
    spark: SparkSession, root: str, registry: str, model_name: str, version: int, stage: str = PRODUCTION
) -> None:
    """Record that ``version`` holds ``stage`` from now on; an earlier production version is thereby archived."""
    version_info(spark, root, model_name, version, registry)
    log = stage_events(spark, root, registry)
    kinds = {f.name: f.dataType for f in log.schema}
    event = log.agg(
        (F.coalesce(F.max("event_id"), F.lit(0)) + 1).alias("event_id"),
        F.greatest(F.max("changed_at"), F.current_timestamp().cast(kinds["changed_at"])).alias("changed_at"),
    ).withColumns({"model_name": F.lit(model_name), "version": F.lit(version), "stage": F.lit(stage)})
    event = event.select(*[F.col(name).cast(kind).alias(name) for name, kind in kinds.items()])
    event.write.mode("append").parquet(table_path(registry, "stage_events"))


def stage_holder(
    spark: SparkSession, root: str, model_name: str, stage: str = PRODUCTION, registry: str | None = None
) -> int:
    """The version of ``model_name`` that holds ``stage`` now (case-insensitive)."""
    stages = current_stages(model_versions(spark, root, registry), stage_events(spark, root, registry))
    rows = (
        stages.where((F.col("model_name") == model_name) & (F.col("stage") == stage.strip().lower()))
        .orderBy(F.col("changed_at").desc(), F.col("version").desc())
        .limit(1)
        .collect()
    )
    if not rows:
        raise LookupError(f"no version of {model_name!r} holds stage {stage!r}")
    return int(rows[0]["version"])


def version_info(spark: SparkSession, root: str, model_name: str, version: int, registry: str | None = None) -> dict:
    """The stored settings of one model version, as a dict."""
    rows = (
        model_versions(spark, root, registry)
        .where((F.col("model_name") == model_name) & (F.col("version") == version))
        .limit(1)
        .collect()
    )
    if not rows:
        raise LookupError(f"model {model_name!r} has no version {version}")
    return rows[0].asDict()

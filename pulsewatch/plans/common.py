"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.session import new_work_dir


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back.

    Used where a result is read more than once (iterative training, several
    aggregations of expensive scores): the written table cuts the lineage,
    so a lost executor re-reads files instead of recomputing the plan.
    """
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

"""Running counts over the scored stream (small, complete-mode state)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anomaly_totals(df: DataFrame) -> DataFrame:
    """``total_records`` and ``count_anomalies`` (NULL on no rows, as SUM is)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum(F.when(F.col("prediction") == -1, 1).otherwise(0)).cast("bigint").alias("count_anomalies"),
    )


def prediction_counts(df: DataFrame) -> DataFrame:
    """``count_records`` per prediction value, NULL as its own group."""
    return df.groupBy("prediction").agg(F.count(F.lit(1)).alias("count_records"))

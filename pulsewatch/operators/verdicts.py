"""The verdict that all models give."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def verdict(score: Column, threshold: float | None) -> Column:
    """-1.0 when the score is strictly above the threshold, else 1.0; NULL score stays NULL."""
    if threshold is None:
        return F.lit(None).cast("double")
    return F.when(score.isNull(), F.lit(None).cast("double")).when(score > F.lit(float(threshold)), -1.0).otherwise(1.0)

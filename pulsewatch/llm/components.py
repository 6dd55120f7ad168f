"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.plans.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of the links ``a, b``; a component is its smallest id.

    Each turn every node takes the smallest label among its neighbours and
    then that label's own label, so paths shorten quickly.
    """
    spark = links.sparkSession
    both = materialize(
        spark, links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "component-links"
    )
    labels = materialize(
        spark, both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "component-labels"
    )
    while True:
        near = (
            both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        )
        moved = labels.join(near, "id").select("id", F.least("component", "near").alias("next"), F.col("component").alias("old"))
        roots = labels.select(F.col("id").alias("next"), F.col("component").alias("root"))
        moved = materialize(
            spark, moved.join(roots, "next", "left").select("id", "old", F.least("next", "root").alias("component")), "component-labels"
        )
        labels = moved.select("id", "component")
        if moved.where("component != old").isEmpty():
            return labels

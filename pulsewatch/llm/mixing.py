"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a seeded shuffled order, repeated
up to ``max_passes`` times.  A document's virtual finish time is the number of
words its source has served up to its end, divided by the source's target, so
all sources advance evenly towards their targets.  The mix is the global order
by finish time, cut where the served words reach the budget.  As the targets
add up to the budget, this is virtual time one; a document in service at the
cut gives only its words served so far.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.llm.common import WORD, broadcast_if_small
from pulsewatch.plans.common import materialize

ROWS_PER_BUCKET = 4096


def position_weights(sources: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for ``source`` by its place in code-point order (null last), repeating ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, (place % len(cycle)).cast("int")))


def source_targets(sources: DataFrame, budget_share: float = 1.5, max_passes: int = 2) -> DataFrame:
    """Add ``target`` words to rows of ``source, source_size, weight``.

    The sources share ``budget_share`` of all words by weight.  No target
    exceeds ``max_passes`` times its source's size; the excess is shared again
    by weight.  Sorted by words per weight, the capped sources come first, so
    running totals give the common level of the others directly.
    """
    every = Window.partitionBy()
    ratio = F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(F.lit(float("inf")))
    before = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.col("all_weight") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    shares = (
        sources.withColumn("cap", (F.col("source_size") * max_passes).cast("double"))
        .withColumn("ratio", ratio)
        .withColumn("budget", F.sum("source_size").over(every) * F.lit(float(budget_share)))
        .withColumn("all_weight", F.sum("weight").over(every))
        .withColumn("level", F.when(F.col("weight") > 0, level))
        .withColumn("common", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(every))
    )
    target = F.when(F.col("weight") > 0, F.least("cap", F.coalesce(F.col("common"), F.lit(float("inf"))) * F.col("weight")))
    return shares.select("source", "source_size", "weight", F.coalesce(target, F.lit(0.0)).alias("target"))


def fair_queue_mix(
    docs: DataFrame,
    weights: DataFrame | None = None,
    budget_share: float = 1.5,
    max_passes: int = 2,
    seed: int = 17,
) -> DataFrame:
    """One row per document with the words the mix takes from it, in mix order.

    ``docs`` needs ``doc_id, text, source``; ``weights`` gives ``source,
    weight`` (default: by position, 5, 2, 1 repeating).  Returns ``doc_id,
    source, size, source_size, target, taken, finish_time``, where
    ``finish_time`` is the first virtual finish time and orders the rows.
    Null text has no words and is never taken.  Null is a source of its own.
    Repeated rows queue separately.  An empty table gives an empty result.

    Running totals come from fixed-size hash buckets, so one large source is
    spread over many tasks.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialize(
        spark,
        docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("place")),
        "mix-sizes",
    )
    depth = max(0, math.ceil(math.log2(max(1, sized.count()) / ROWS_PER_BUCKET)))
    bucket = F.shiftrightunsigned(F.shiftrightunsigned("place", 1), 63 - depth)
    # Hash order as unsigned numbers, the order of the buckets.
    sized = sized.withColumn("bucket", bucket).withColumn("place", F.shiftrightunsigned("place", 1))

    sums = materialize(spark, sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-sums")
    sources = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    if weights is None:
        sources = position_weights(sources)
    else:
        given = weights.select(F.col("source").alias("given"), F.col("weight").cast("double"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("given")), "left").drop("given").fillna(0.0, ["weight"])
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")
    )
    targets = source_targets(sources, budget_share, max_passes).withColumnRenamed("source", "t")
    plan = materialize(
        spark, offsets.join(targets, F.col("s").eqNullSafe(F.col("t"))).drop("t", "weight"), "mix-plan"
    )

    within = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (
        sized.withColumn("served", F.sum("size").over(within))
        .join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("end", F.col("offset") + F.col("served"))
    )
    words = F.lit(0).cast("long")
    for n in range(max_passes):
        start = F.col("end") - F.col("size") + F.col("source_size") * n
        words += F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), F.round("target").cast("long") - start))
    return queued.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        words.alias("taken"),
        F.when(F.col("target") > 0, F.col("end") / F.col("target")).alias("finish_time"),
    ).orderBy(F.col("finish_time").asc_nulls_last(), "doc_id")

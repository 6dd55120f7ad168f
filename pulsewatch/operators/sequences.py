"""Series operators: planted spikes, sliding windows, error statistics.

A series is a long table ``series_id, pos, value``; ``pos`` orders the points
and need not be contiguous.  Window k of a series holds its points k..k+size-1
in ``pos`` order.

Sliding windows never put a whole series in one task.  Points are first
sorted into ranges and the ranges' counts turned into offsets, which gives
every point its row number in the series; rows are then cut into
chunks of ``chunk`` row numbers, and the first ``size - 1`` rows of each chunk
are copied to the chunk before it, so every window lies inside one chunk.
Each task therefore sees at most ``chunk + size - 1`` rows, however long the
series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.plans.common import materialize

BLOCK = 1 << 16


def _floor_div(c: Column, d: int) -> Column:
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("bigint")


def add_offsets(points: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add the summed ``delta`` of matching offsets to each point's value.

    Offsets are summed per point first, so several offsets at one point and
    offsets at absent points are both handled by one left join.
    """
    per_point = offsets.groupBy("series_id", "pos").agg(F.sum("delta").alias("__delta"))
    joined = points.join(per_point, on=["series_id", "pos"], how="left")
    return joined.withColumn("value", F.col("value") + F.coalesce(F.col("__delta"), F.lit(0.0))).drop("__delta")


def row_numbers(points: DataFrame, by: str = "series_id", order: str = "pos") -> DataFrame:
    """Add ``__idx`` (0-based row number in ``order`` within ``by``) and ``__n`` (series length).

    The rows are sorted into ranges of about equal size and stored, so a long
    series spreads over many tasks whatever its positions are.  Only the number
    of rows that each range holds of each series is added up.
    """
    ranged = points.repartitionByRange(by, order).sortWithinPartitions(by, order)
    stored = materialize(points.sparkSession, ranged.withColumn("__row", F.monotonically_increasing_id()), "ordered-points")
    in_range = F.shiftright("__row", 33)  # the upper bits of these ids are the range's number
    counts = stored.groupBy(by, in_range.alias("__range")).agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(by).alias("__by"),
        "__range",
        (F.coalesce(F.sum("__rows").over(before), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__rows").over(Window.partitionBy(by)).alias("__n"),
    )
    joined = stored.join(offsets, F.col(by).eqNullSafe(F.col("__by")) & (in_range == F.col("__range")))
    return joined.withColumn("__idx", F.col("__row") + F.col("__shift")).select(*points.columns, "__n", "__idx")


def sliding_windows(
    points: DataFrame,
    size: int = 10,
    include_last: bool = False,
    value: str = "value",
    chunk: int = BLOCK,
) -> DataFrame:
    """Windows of ``size`` consecutive points, stride one.

    A series of n points gives n - size windows (the last full window is
    left out unless ``include_last``); windows holding a NULL are dropped.
    Output: ``series_id, pos`` (first point), ``end_pos`` (last point) and
    ``sequence`` (the values in order).
    """
    # A window must fit in its own chunk plus the copied head of the next.
    chunk = max(chunk, size)
    numbered = row_numbers(points.select("series_id", "pos", value))
    home = _floor_div(F.col("__idx"), chunk)
    spill = (F.pmod(F.col("__idx"), F.lit(chunk)) < size - 1) & (home > 0)
    chunks = F.when(spill, F.array(home, home - 1)).otherwise(F.array(home))
    spread = numbered.select("*", F.explode(chunks).alias("__chunk"))
    w = Window.partitionBy("series_id", "__chunk").orderBy("__idx")
    seq = F.array(F.col(value), *[F.lead(value, j).over(w) for j in range(1, size)])
    end = F.lead("pos", size - 1).over(w)
    last_start = F.col("__n") - size if include_last else F.col("__n") - size - 1
    windows = spread.select(
        "series_id", "pos", end.alias("end_pos"), seq.alias("sequence"), "__idx", "__chunk", "__n"
    ).where((F.col("__chunk") == _floor_div(F.col("__idx"), chunk)) & (F.col("__idx") <= last_start))
    windows = windows.where(F.forall("sequence", lambda x: x.isNotNull()))
    return windows.select("series_id", "pos", "end_pos", "sequence")


def error_stats(errors: DataFrame, k: float = 2.0, by: str = "series_id") -> DataFrame:
    """Per series: window count, mean error, sample deviation, mean + k deviations."""
    return errors.groupBy(by).agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("error").alias("mean_error"),
        F.stddev_samp("error").alias("std_error"),
    ).withColumn("threshold", F.col("mean_error") + F.lit(k) * F.col("std_error"))


def flag_above(errors: DataFrame, k: float = 2.0, by: str = "series_id") -> DataFrame:
    """Windows whose error is strictly above their series' mean + k deviations."""
    stats = error_stats(errors, k, by).select(by, "threshold")
    return errors.join(stats, on=by, how="inner").where(F.col("error") > F.col("threshold"))


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum.

    Bin b covers [lower, upper); the last bin also holds the maximum; when
    all values are equal they all fall in bin 1.  Every bin is returned.
    """
    spark = df.sparkSession
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return spark.range(1, bins + 1).select(
            F.col("id").cast("int").alias("bin"), F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"),
        )
    width = (hi - lo) / bins
    x = F.col(col)

    def lower(b):
        return F.lit(lo) + (b - 1).cast("double") * F.lit(width)

    def upper(b):
        return F.lit(lo) + b.cast("double") * F.lit(width)

    if width == 0:
        binned = df.select(F.lit(1).alias("bin"))
    else:
        guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)), F.lit(bins))
        fixed = (
            F.when((guess > 1) & (x < lower(guess)), guess - 1)
            .when((guess < bins) & (x >= upper(guess)), guess + 1)
            .otherwise(guess)
        )
        binned = df.where(x.isNotNull()).select(fixed.alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    return all_bins.join(counts, on="bin", how="left").select(
        "bin", lower(b).alias("lower"), upper(b).alias("upper"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )

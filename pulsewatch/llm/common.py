"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.plans.common import materialize

BROADCAST_ROWS = 2_000_000

WORD = r"[^ \x09-\x0D]+"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most ``max_rows`` rows, else unchanged.

    Meant for slim, already written tables: counting them is cheap, and beyond
    the bound Spark joins by shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_place(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_place``, a number for each different pair of ``doc_id`` and text.

    Places are ordered by id, those without an id last.  Ids that are all
    present and different are their own places.
    """
    number = F.col("doc_id").cast("long")
    if docs.groupBy(number.alias("id")).count().where("count > 1 OR id IS NULL").isEmpty():
        return docs.withColumn("_place", number)
    marked = docs.select("*", number.alias("_id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("_mark"))
    ordered = marked.select("_id", "_mark").distinct().orderBy(F.asc_nulls_last("_id"), "_mark")
    places = materialize(docs.sparkSession, ordered.withColumn("_place", F.monotonically_increasing_id()), "places").alias("p")
    same = F.col("m._id").eqNullSafe(F.col("p._id")) & (F.col("m._mark") == F.col("p._mark"))
    placed = marked.alias("m").join(broadcast_if_small(places, 500_000), same)
    return placed.select(*[F.col(f"m.`{c}`") for c in docs.columns], "p._place")


def text_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start,end,value>>``.

    Offsets count code points and ends are exclusive.  The pieces between the
    matches and the matches themselves alternate, so their lengths add up to
    the offsets.  Null text has no matches.
    """
    text = F.coalesce(text, F.lit(""))
    pieces = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(seen: Column, piece: Column) -> Column:
        value = piece.getField("1")
        start = seen["pos"] + F.length(piece.getField("0"))
        end = start + F.coalesce(F.length(value), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
        return F.struct(
            end.alias("pos"),
            F.when(value.isNull(), seen["spans"]).otherwise(F.concat(seen["spans"], F.array(span))).alias("spans"),
        )

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("pos"), empty.alias("spans")), step, lambda seen: seen["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(empty)


def join_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span in the given order, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

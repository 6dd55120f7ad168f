"""Find passages of benchmark items in documents with SimHash and exact verification.

A document is compared with an item through windows as long as the item.  Any
window that is similar enough shares a word shingle with the item, and the
places of the shared shingle fix where the window starts, so only such windows
are formed.  Their SimHash fingerprints are looked up in a multi-index: 64 bits
cut into one block more than the allowed number of differing bits, so that
every fingerprint within that radius agrees in a block.  What is found is
verified by exact weighted shingle similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.llm.common import broadcast_if_small
from pulsewatch.plans.common import materialize

WORDS = 5
SPACE = " \t\n\x0b\f\r"
#: Bits of the SimHash of hashed shingles ``h``: the majority of the shingles' bits.
SIMHASH = """aggregate(transform(sequence(0, 63), b ->
    if(2 * aggregate(h, 0, (n, x) -> n + cast(shiftright(x, b) & 1 as int)) > size(h), shiftleft(1L, b), 0L)),
    0L, (bits, bit) -> bits | bit)"""


def words_of(text: Column) -> Column:
    """Lower-case words between ASCII white space; null and blank texts give one empty word."""
    return F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(SPACE)), r"[ \x09-\x0D]+")


def hashed_shingles(words: str) -> Column:
    """Hashes of all five-word shingles of an array column, in order; none for fewer words."""
    return F.expr(
        f"if(size({words}) < {WORDS}, array(), transform(sequence(1, size({words}) - {WORDS - 1}), i -> xxhash64(slice({words}, i, {WORDS}))))"
    )


def _blocks(fingerprint: str, radius: int) -> Column:
    """The ``radius + 1`` numbered blocks of a 64-bit fingerprint."""
    cuts = [round(i * 64 / (radius + 1)) for i in range(radius + 2)]
    block = lambda a, b: F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
    return F.array(*[F.struct(F.lit(i).alias("no"), block(a, b).alias("bits")) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))])


def _similarity(left: str, right: str) -> Column:
    """Weighted Jaccard similarity of two shingle arrays, each shingle weighing as often as it occurs."""
    times = lambda side: f"size(filter({side}, x -> x = g))"
    both = f"aggregate(array_distinct({left}), 0, (n, g) -> n + least({times(left)}, {times(right)}))"
    return F.expr(f"{both} / (size({left}) + size({right}) - {both})")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, similarity: float = 0.8, radius: int = 22) -> DataFrame:
    """``doc_id, key, item_id, start_word, similarity``: each item's best window per document.

    ``docs`` has ``doc_id, text`` and ``items`` ``item_id, text``; ``key``
    identifies id and text of a document.  Documents without a passage give no
    row.  Items of fewer than five words are left out, since any prose holds
    them.  Null and empty texts match nothing; repeated rows are found once.
    """
    spark = docs.sparkSession
    index = materialize(
        spark,
        items.where("item_id IS NOT NULL")
        .select("item_id", words_of(F.col("text")).alias("w"))
        .select("item_id", F.size("w").alias("n_words"), hashed_shingles("w").alias("h"))
        .where(F.size("h") > 0)
        .distinct()
        .select("*", F.expr(SIMHASH).alias("bits")),
        "benchmark-index",
    )
    places = materialize(
        spark, index.select(F.posexplode("h").alias("item_at", "shingle"), "n_words").distinct(), "benchmark-shingles"
    )
    # Scan: a shared shingle gives the start of an item-sized window.  The window is cut out here, so texts are never shuffled.
    scanned = (
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), words_of(F.col("text")).alias("w"))
        .select("doc_id", "key", "w", F.posexplode(hashed_shingles("w")).alias("at", "shingle"))
        .join(broadcast_if_small(places), "shingle")
        .withColumn("start", F.greatest(F.lit(0), F.col("at") - F.col("item_at")))
        .withColumn("length", F.col("n_words") + F.least(F.lit(0), F.col("at") - F.col("item_at")))
        .select("doc_id", "key", "start", "n_words", F.expr("slice(w, start + 1, length)").alias("w"))
    )
    windows = materialize(
        spark,
        scanned.groupBy("doc_id", "key", "start", "n_words", F.xxhash64("w").alias("content")).agg(F.first("w").alias("w")).drop("content"),
        "item-windows",
    )
    printed = materialize(
        spark,
        windows.withColumn("h", hashed_shingles("w")).where(F.size("h") > 0).withColumn("bits", F.expr(SIMHASH)).drop("w"),
        "window-fingerprints",
    )
    blocks = index.select("item_id", "n_words", F.col("bits").alias("item_bits"), F.explode(_blocks("bits", radius)).alias("block"))
    near = (
        printed.select("doc_id", "key", "start", "n_words", "bits", F.explode(_blocks("bits", radius)).alias("block"))
        .join(broadcast_if_small(blocks), ["n_words", "block"])
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= radius)
        .select("doc_id", "key", "start", "n_words", "bits", "item_id")
        .distinct()
    )
    compared = (
        near.join(printed.drop("doc_id"), ["key", "start", "n_words", "bits"])
        .join(broadcast_if_small(index.select("item_id", F.col("h").alias("item_h"))), "item_id")
        .withColumn("similarity", _similarity("h", "item_h"))
        .where(F.col("similarity") >= similarity)
    )
    return (
        compared.groupBy("doc_id", "key", "item_id")
        .agg(F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start_word"), F.max("similarity").alias("similarity"))
        .select("doc_id", "key", "item_id", "start_word", "similarity")
    )


def without_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; columns and other rows stay."""
    found = materialize(docs.sparkSession, find_benchmark_passages(docs, items).select("key").distinct(), "contaminated")
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("key"))
    return keyed.join(broadcast_if_small(found), "key", "left_anti").select("doc.*")

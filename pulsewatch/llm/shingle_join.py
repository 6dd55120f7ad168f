"""Near-duplicate classes by an exact Jaccard join of word-shingle sets.

Documents are rows and shingles are columns of a sparse 0/1 matrix whose
product with its own transpose counts common shingles.  The columns are cut
into hash ranges.  Two sets at the wanted similarity differ in few shingles,
so they agree in at least a number of ranges that follows from their sizes,
and the first of these agreements lie among the first ranges of both.  The
product therefore runs over the leading ranges alone: equal range contents
meet in a shuffle, agreements add up per pair, pairs below the bound are
discarded, and only the rest is compared shingle by shingle.

Links are wanted for their classes.  Every candidate first meets one pivot,
which joins most of a class with few comparisons.  Documents that still share
rare ranges across classes compare outlines of their sets, a bit or two per
shingle, which differ in no more places than the sets do.  Classes whose
outlines are close enough form families, and these are multiplied out in blocks
of bounded size, which return only the links that join classes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.llm.common import broadcast_if_small, with_place
from pulsewatch.llm.components import connected_components
from pulsewatch.llm.shingles import mix, shingle_hashes
from pulsewatch.plans.common import materialize

#: Lower ends of the size classes; ranges can only be compared within one class.
SIZES = [4, *(2**i for i in range(8, 41))]
#: ``bound`` is ``class * 2**22 + least number of agreements`` for ranges and ``-1 - size`` for whole sets.
ROWS = "key long, doc long, bound int"
NAMES = ["key", "doc", "bound"]
#: Range keys keep 48 bits, the last one clear: they only propose pairs, and short keys take less space in shuffles.
RANGE_BITS = np.uint64(2**48 - 2)
#: Most bits in the outline of a set; outlines of very long texts tell less.
OUTLINE_BITS = 2**13
#: Rows that one call compares by outline.
OUTLINE_ROWS = 50_000


def range_keys(hashes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """For each size class a set can find partners in: keys of its leading filled ranges and their ``bound``.

    In the lowest class every shingle is a range of its own.
    """
    n = len(hashes)
    if n < SIZES[0]:
        return
    own = bisect_right(SIZES, n) - 1
    for size_class in (own, own + 1):
        floor, top = SIZES[size_class], SIZES[size_class + 1]
        largest = min(n * 100 // percent, top - 1)
        if largest < floor:
            return
        differing = (n + largest) * (100 - percent) // (100 + percent)
        if size_class:
            ranges = (2 * top * (100 - percent) // (100 + percent)) * 5 // 4 + 1
            place = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            filled, share = len(starts), 16
            content = np.add.reduceat(mix(hashes + np.uint64(size_class)), starts) + place[starts]
        else:
            filled, share, content = n, 4, hashes
        # A set sends n // share ranges more than can differ, so a pair meets as often as its smaller set allows.
        smallest = -(-n * percent // 100)
        least = max(1, min(smallest // share, filled - differing))
        yield mix(content[: differing + max(1, n // share)]) & RANGE_BITS, size_class * 2**22 + min(least, 2**22 - 1)


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*NAMES, "first"][: len(columns)])


def _incidence(percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, docs, bounds, held = [], [], [], 0
            for doc, text in zip(batch.column(0).to_numpy(), batch.column(1), strict=True):
                hashes = shingle_hashes(text.as_py())
                whole = mix(np.array([mix(hashes).sum() if len(hashes) else doc.astype(np.uint64)], dtype=np.uint64))
                for key, bound in [(whole | np.uint64(1), -1 - len(hashes)), *range_keys(hashes, percent)]:
                    keys.append(key.view(np.int64))
                    docs.append(np.full(len(key), doc))
                    bounds.append(np.full(len(key), bound, dtype=np.int32))
                    held += len(key)
                if held > 100_000:
                    yield _batch(*map(np.concatenate, (keys, docs, bounds)))
                    keys, docs, bounds, held = [], [], [], 0
            if keys:
                yield _batch(*map(np.concatenate, (keys, docs, bounds)))

    return rows


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and document: whole-set rows, and range rows that several documents have.

    Adds ``first``, the smallest document with the key.
    """
    last_key, last_first, waiting = None, None, None
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        if not len(columns[0]):
            continue
        if waiting is not None:
            columns = [np.concatenate(pair) for pair in zip(waiting, columns, strict=True)]
        key, doc, bound = columns
        new = np.append(key[0] != last_key, key[1:] != key[:-1])
        begins = np.flatnonzero(np.append(True, new[1:]))
        first = np.repeat(doc[begins], np.diff(np.append(begins, len(key))))
        if not new[0]:
            first[: begins[1] if len(begins) > 1 else len(key)] = last_first
        shared = ~new | np.append(~new[1:], False) | (bound < 0)
        # The last row of a new key may yet prove to be shared.
        hold = bool(new[-1]) and not shared[-1]
        yield _batch(*(c[shared] for c in (*columns, first)))
        waiting = [c[-1:].copy() for c in columns] if hold else None
        if hold:
            last_key = None if len(key) == 1 else key[-2]
            last_first = None if len(key) == 1 else first[-2]
        else:
            last_key, last_first = key[-1], first[-1]


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets reach the similarity."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def reaches(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)

        return pd.Series([reaches(x, y) for x, y in zip(left, right, strict=True)], dtype=bool)

    # The pairs go to the sets; only the sets of pairs are moved, to their second documents.
    side = lambda name: sets.select(F.col("doc").alias(name), F.col("hashes").alias(f"{name}_set"))
    second = side("b").join(broadcast_if_small(pairs.select("b").distinct()), "b")
    return side("a").join(broadcast_if_small(pairs), "a").join(second, "b").where(similar("a_set", "b_set")).select("a", "b")


def linking_pairs(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of a block, as few as possible.

    Row by row, the product counts the shingles a set has in common with all others.
    """
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    by_column = np.argsort(column, kind="stable")
    filled = np.bincount(column)
    begin = np.cumsum(filled) - filled
    held, ends, label, out = owner[by_column], np.cumsum(sizes), np.arange(len(sets)), []
    for row in range(len(sets)):
        mine = column[ends[row] - sizes[row] : ends[row]]
        mine = mine[filled[mine] > 1]
        if not len(mine):
            continue
        counts = filled[mine]
        at = np.repeat(begin[mine] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(held[at], minlength=len(sets))
        linked = np.flatnonzero((100 * common >= percent * (sizes + sizes[row] - common)) & (label != label[row]))
        labels, one = np.unique(label[linked], return_index=True)
        out += [(int(docs[row]), int(docs[linked[i]])) for i in one]
        label[np.isin(label, labels)] = label[row]
    return out


def _meeting_often(rows: DataFrame) -> DataFrame:
    """The ranges of documents that share enough of them, in that size class, to have a partner."""
    shared = F.count(F.lit(1)).over(Window.partitionBy("doc", "bound"))
    return rows.withColumn("shared", shared).where(F.col("shared") >= F.col("bound") % 2**22).drop("shared")


def _across_classes(rows: DataFrame) -> DataFrame:
    """The ranges that documents of several classes have."""
    of_key = Window.partitionBy("key")
    several = rows.withColumn("low", F.min("class").over(of_key)).withColumn("high", F.max("class").over(of_key))
    return several.where("low != high").drop("low", "high")


def _rarest(rows: DataFrame) -> DataFrame:
    """The least frequent ranges of every document, enough for partners to share one of them.

    Partners share at least the number of ranges that ``bound`` tells.  So each
    can leave out one range less than that, the most frequent first, and the
    rarest that they share stays with both.  Ranges of widespread passages
    mostly go, which would else tie all documents that quote them together.
    """
    held = F.count(F.lit(1)).over(Window.partitionBy("key"))
    place = F.row_number().over(Window.partitionBy("doc", "bound").orderBy(F.desc("held"), "key"))
    return rows.withColumn("held", held).withColumn("place", place).where(F.col("place") >= F.col("bound") % 2**22).drop("held", "place")


def outline(hashes: np.ndarray, size_class: int) -> bytes:
    """One bit per ending of a hash: whether an odd number of ``hashes`` has it.

    A shingle that only one of two sets has turns one bit, so outlines of the
    same size class differ in at most as many bits as the sets do in shingles.
    """
    bits = min(SIZES[size_class + 1], OUTLINE_BITS)
    endings = (hashes & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(endings, minlength=bits) & 1).astype(bool)).tobytes()


def close_classes(rows: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Pairs of classes that join all those with sets which may be similar by their outlines.

    ``rows`` (``meeting, n, class, outline``) have outlines of one length; only rows of the same meeting are compared.
    """
    rows = rows.sort_values(["meeting", "n"])
    meeting, n = rows["meeting"].to_numpy(), rows["n"].to_numpy()
    names, label = np.unique(rows["class"].to_numpy(), return_inverse=True)
    outlines = np.frombuffer(b"".join(rows["outline"]), np.uint64).reshape(len(rows), -1)
    joined, out = np.arange(len(names)), []
    left, step = np.arange(len(rows) - 1), 1
    while len(left):
        # Sizes rise within a meeting, so a row without a partner at this distance has none further on.
        right = left + step
        left = left[(meeting[left] == meeting[right]) & (100 * n[left] >= percent * n[right])]
        a = left[label[left] != label[left + step]]
        b = a + step
        differing = np.bitwise_count(outlines[a] ^ outlines[b]).sum(axis=1, dtype=np.int64)
        close = (100 + percent) * differing <= (100 - percent) * (n[a] + n[b])
        if close.any():
            for x, y in np.unique(np.stack([label[a[close]], label[b[close]]], axis=1), axis=0):
                x, y = joined[x], joined[y]
                if x != y:
                    out.append((int(names[x]), int(names[y])))
                    joined[joined == y] = x
            label = joined[label]
        step += 1
        left = left[left + step < len(rows)]
    return out


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows`` (``doc, blocks``) once for every pair ``i, j`` of their group's blocks that holds the document's own."""
    own, other = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = rows.withColumn("own", own).withColumn("other", other)
    return spread.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("blocks", "own", "other")


def _families(near: DataFrame, sets: DataFrame, percent: int, block: int = 4096) -> DataFrame:
    """``id, component`` of the documents of ``near`` (``key, doc, size_class, class``) that may have partners in other classes.

    Documents with a common range meet, and their classes join if outlines are
    close.  Ranges that the same documents have make one meeting.
    """
    spark = near.sparkSession
    docs = near.select("doc", "size_class", "class").distinct()

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [outline(np.frombuffer(h.as_py(), np.uint64), c) for h, c in zip(batch["hashes"], batch["size_class"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(packed, pa.binary())], names=[*batch.schema.names[:-1], "outline"])

    outlines = sets.join(broadcast_if_small(materialize(spark, docs, "open-documents")), "doc").select("doc", "size_class", "class", "n", "hashes")
    outlines = outlines.mapInArrow(outlined, "doc long, size_class int, class long, n long, outline binary")

    same = [F.count(F.lit(1)).alias("held"), F.min("doc").alias("low"), F.max("doc").alias("high"), F.bit_xor(F.xxhash64("doc")).alias("mark")]
    meetings = near.groupBy("key").agg(*same).groupBy("held", "low", "high", "mark").agg(F.min("key").alias("key"))
    meetings = meetings.select("key", F.ceil(F.col("held") / block).cast("int").alias("blocks"))
    rows = _dealt(near.select("key", "doc", "size_class").join(meetings, "key"))
    rows = materialize(spark, rows.select("doc", "size_class", F.xxhash64("key", "i", "j").alias("meeting")), "meetings")
    parts = rows.count() // OUTLINE_ROWS + 1

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        found = [pair for _, part in batch.groupby(batch["outline"].str.len()) for pair in close_classes(part, percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    met = rows.join(outlines, ["doc", "size_class"]).select(F.pmod("meeting", F.lit(parts)).alias("part"), "meeting", "n", "class", "outline")
    joined = connected_components(met.groupBy("part").applyInPandas(compare, "a long, b long"))
    return docs.select("doc", "class").distinct().join(joined, F.col("class") == F.col("id")).select(F.col("doc").alias("id"), "component")


def _multiplied(families: DataFrame, sets: DataFrame, percent: int, block: int = 4096, shingles: int = 1_500_000) -> DataFrame:
    """Links within families (``id, component``), from every pair of their blocks.

    A block holds about ``block`` documents and ``shingles`` shingles at most,
    so long documents need no more memory than short ones.
    """
    members = families.select(F.col("id").alias("doc"), "component")
    needed = F.greatest(F.count(F.lit(1)) / block, F.sum("n") / shingles)
    blocks = members.join(sets.select("doc", "n"), "doc").groupBy("component").agg(F.ceil(needed).cast("int").alias("blocks"))

    def multiply(batch: pd.DataFrame) -> pd.DataFrame:
        found = linking_pairs(batch["doc"].to_numpy(), [np.frombuffer(x, np.uint64) for x in batch["hashes"]], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    spread = materialize(families.sparkSession, _dealt(members.join(blocks, "component")), "family-blocks")
    return sets.drop("n").join(broadcast_if_small(spread), "doc").groupBy("component", "i", "j").applyInPandas(multiply, "a long, b long")


def near_duplicate_classes(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs`` (``doc_id, text``).

    Two documents link if their sets of distinct five-word shingles have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    id reachable by links, null if no document of the class has one.  Texts
    without words have size 0 and link with nothing.  Different texts with the
    same id, or without one, are documents of their own.
    """
    placed = with_place(docs)
    found = place_classes(placed, percent)
    other = placed.where("NOT doc_id <=> _place").select(F.col("_place").alias("component"), F.col("doc_id").cast("long").alias("name")).distinct()
    names = materialize(docs.sparkSession, other.withColumn("named", F.lit(True)), "place-names")
    return (
        placed.select("doc_id", "_place")
        .join(found, "_place")
        .join(broadcast_if_small(names), "component", "left")
        .select("doc_id", "n_shingles", F.when(F.col("named"), F.col("name")).otherwise(F.col("component")).alias("component_id"))
    )


def place_classes(placed: DataFrame, percent: int = 80) -> DataFrame:
    """``_place, n_shingles, component`` per place of ``placed`` (``_place, text``); a component is its smallest place."""
    spark = placed.sparkSession
    if percent < 80:
        raise ValueError("the join is exact from a similarity of 80 percent on")
    texts = placed.select(F.col("_place").alias("doc"), F.col("text").cast("binary").alias("text"))
    shared = materialize(
        spark,
        texts.mapInArrow(_incidence(percent), ROWS)
        .repartition("key")
        .sortWithinPartitions("key", "doc")
        .mapInArrow(_shared_only, f"{ROWS}, first long"),
        "shared-ranges",
    )
    whole = shared.where("bound < 0").withColumn("n", -1 - F.col("bound"))
    copies = materialize(spark, whole.where("n > 0 AND doc != first").select("doc", F.col("first").alias("of")).distinct(), "set-copies")

    # One row per range and distinct set, of documents with enough shared ranges to have a partner.
    distinct = shared.where("bound >= 0").join(broadcast_if_small(copies.select("doc")), "doc", "left_anti")
    ranges = materialize(spark, _meeting_often(distinct.repartition("doc")), "candidate-ranges")
    wanted = materialize(spark, ranges.select("doc").distinct(), "candidates")

    def hash_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                hashes = [shingle_hashes(t.as_py()) for t in part.column(1)]
                sizes, packed = pa.array([len(h) for h in hashes], pa.int64()), pa.array([h.tobytes() for h in hashes], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, packed], names=["doc", "n", "hashes"])

    sets = materialize(
        spark, texts.join(broadcast_if_small(wanted), "doc").mapInArrow(hash_sets, "doc long, n long, hashes binary"), "candidate-sets"
    )

    links = materialize(spark, copies.select(F.col("doc").alias("a"), F.col("of").alias("b")), "links")
    pairs = (
        ranges.withColumnRenamed("first", "pivot")
        .where("doc != pivot")
        .groupBy("doc", "pivot")
        .count()
        .join(broadcast_if_small(wanted.withColumnRenamed("doc", "pivot")), "pivot", "left_semi")
        .groupBy("doc")
        .agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot"))
        .select(F.col("doc").alias("a"), F.col("pivot").alias("b"))
    )
    joined = materialize(spark, _verified(materialize(spark, pairs, "pivot-pairs"), sets, percent), "links")
    found = connected_components(joined)
    classes = wanted.join(found, wanted["doc"] == found["id"], "left").select("doc", F.coalesce("component", "doc").alias("class"))

    # Ranges that several classes share, of documents that have enough of them.
    classes = broadcast_if_small(materialize(spark, classes, "classes"))
    opened = _meeting_often(_across_classes(ranges.select("key", "doc", "bound").join(classes, "doc")))
    size_class = F.shiftright("bound", 22).alias("size_class")
    near = materialize(spark, _across_classes(_rarest(opened)).select("key", "doc", size_class, "class"), "open-ranges")
    families = materialize(spark, _families(near, sets, percent), "families")
    links = links.union(joined).union(materialize(spark, _multiplied(families, sets, percent), "links"))
    found = connected_components(links)
    sizes = whole.groupBy(F.col("doc").alias("id")).agg(F.max("n").alias("n"))
    return sizes.join(found, "id", "left").select(
        F.col("id").alias("_place"), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component")
    )

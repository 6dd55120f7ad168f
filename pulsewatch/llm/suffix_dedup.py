"""Remove byte strings that repeat an earlier part of the corpus, by suffix sorting.

Sorting every suffix of a corpus at once needs many times its size.  Only
suffixes that start with a repeated string matter, so the texts are first cut
at content-defined anchors: equal strings of ``LENGTH`` bytes hold the same
anchor at the same place.  Stretches whose anchor appears once are done, and
identical stretches collapse to their first place.

The different stretches around one anchor form a suffix bucket.  Buckets are
sorted block by block.  The first bytes decide most comparisons; long ties are
settled by ranks, computed beforehand for a difference cover (two of every
three positions), so memory stays proportional to a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.llm.common import broadcast_if_small, with_place
from pulsewatch.llm.shingles import BYTE_VALUES, CHUNK, _tables, mix
from pulsewatch.plans.common import materialize

LENGTH = 100
GRAM = 32
SPAN = LENGTH - GRAM + 1
BLOCK_BYTES = 1 << 21
PLACE = "anchor long, stretch long, doc long, start int, size int"


def _prefix_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _tables(len(raw) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * up[: len(raw)])]), down


def stretches(raw: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hash, content hash, start and size of each stretch of a text.

    A stretch joins the strings of ``LENGTH`` bytes that share their anchor,
    the leftmost smallest hash of ``GRAM`` bytes in them.
    """
    for at in range(0, len(raw) - LENGTH + 1, CHUNK):
        part = raw[at : at + CHUNK + LENGTH - 1]
        sums, down = _prefix_hashes(part)
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(part) - GRAM + 1])
        ranked = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        rows = np.concatenate([ranked, np.full(-len(ranked) % SPAN, 2**64 - 1, np.uint64)]).reshape(-1, SPAN)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(part) - LENGTH + 1
        anchor = (np.minimum(behind[:windows], ahead[SPAN - 1 : SPAN - 1 + windows]) & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        last = np.append(first[1:], windows) + LENGTH - 1
        content = mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))
        yield grams[anchor[first]], content, first + at, last - first


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ("anchor", "stretch", "start", "size", "doc")
    held: list[tuple] = []
    for batch in batches:
        for doc, text in zip(batch["doc"], batch["text"], strict=True):
            for anchor, content, start, size in stretches(np.frombuffer((text or "").encode(), np.uint8)):
                held.append((anchor.view(np.int64), content.view(np.int64), start, size, np.full(len(start), doc)))
            if len(held) >= 1000:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held, strict=True)), strict=True)))
                held = []
    if held:
        yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held, strict=True)), strict=True)))


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From places sorted by anchor, stretch and place: those whose anchor has another place; ``again`` marks later copies."""
    before, waiting = None, None  # the last row seen, and whether it still waits for a second place of its anchor
    for batch in batches:
        if not len(batch):
            continue
        held = waiting is not None
        if held:
            batch = pd.concat([waiting, batch], ignore_index=True)
        anchor, stretch = batch["anchor"].to_numpy(), batch["stretch"].to_numpy()
        doc, start = batch["doc"].to_numpy(), batch["start"].to_numpy()
        same = np.append(not held and before is not None and anchor[0] == before[0], anchor[1:] == anchor[:-1])
        copy = same & np.append(before is not None and stretch[0] == before[1], stretch[1:] == stretch[:-1])
        lead = np.maximum.accumulate(np.where(~copy, np.arange(len(copy)), -1))
        first_doc = np.where(lead < 0, before[2] if before else 0, doc[lead])
        first_start = np.where(lead < 0, before[3] if before else 0, start[lead])
        batch["again"] = copy & ((doc != first_doc) | (start != first_start))
        keep = same | np.append(same[1:], False)
        wait = not keep[-1]
        yield batch[keep]
        waiting = batch.iloc[-1:].drop(columns="again") if wait else None
        before = (anchor[-1], stretch[-1], first_doc[-1], first_start[-1])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` ordered by what follows them, exact for at least ``LENGTH`` bytes.

    Positions 1 and 2 of every 3 are the difference cover: for any two
    positions, a shift of at most 2 brings both into it.
    """
    n = len(text)
    t = np.concatenate([text.astype(np.int64) + 1, np.zeros(4, np.int64)])
    cover = np.flatnonzero(np.arange(n) % 3 != 0)
    rank = np.zeros(n + 4 * LENGTH, dtype=np.int64)
    rank[cover] = np.unique(t[cover] << 20 | t[cover + 1] << 10 | t[cover + 2], return_inverse=True)[1] + 1
    depth = 3
    while depth < LENGTH:
        rank[cover] = np.unique(rank[cover] << 32 | rank[cover + depth], return_inverse=True)[1] + 1
        depth *= 2
    one, two = (lambda i: t[i] << 32 | rank[i + 1]), (lambda i: t[i] << 42 | t[i + 1] << 32 | rank[i + 2])
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(one(rest), kind="stable")]
    ordered = cover[np.argsort(rank[cover], kind="stable")]
    smaller = np.searchsorted(one(ordered[ordered % 3 == 1]), one(rest)) + np.searchsorted(two(ordered[ordered % 3 == 2]), two(rest))
    smaller = np.maximum.accumulate(smaller)  # beyond the ranks' depth ties are in any order
    order = np.empty(n, dtype=np.int64)
    taken = np.zeros(n, dtype=bool)
    taken[smaller + np.arange(len(rest))] = True
    order[taken], order[~taken] = rest, ordered
    return order


def later_copies(pieces: list[bytes], docs: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """``doc, start, stop`` of the strings in a block of stretches that start earlier elsewhere."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begin = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(pieces)), sizes)
    offset = np.arange(len(text)) - begin[piece]
    order = suffix_order(text)
    order = order[offset[order] + LENGTH <= sizes[piece[order]]]
    view, equal = np.lib.stride_tricks.sliding_window_view(text, LENGTH), np.zeros(len(order), dtype=bool)
    for at in range(1, len(order), 1 << 16):
        here = order[at : at + (1 << 16)]
        equal[at : at + len(here)] = (view[here] == view[order[at - 1 : at - 1 + len(here)]]).all(1)
    group = np.cumsum(~equal)
    doc, place = docs[piece[order]], starts[piece[order]] + offset[order]
    by = np.lexsort((place, doc, group))
    # After sorting, a string is a later copy if the first place of its group is another one.
    head = np.maximum.accumulate(np.where(np.append(True, np.diff(group[by]) > 0), np.arange(len(by)), 0))
    later = by[(doc[by] != doc[by[head]]) | (place[by] != place[by[head]])]
    gone = np.zeros(len(text) + 1, dtype=bool)
    gone[order[later]] = True
    edges = np.flatnonzero(np.diff(np.append(False, gone).astype(np.int8)))
    first, last = edges[::2], edges[1::2]
    where = starts[piece[first]] + offset[first]
    return pd.DataFrame({"doc": docs[piece[first]], "start": where, "stop": where + (last - first) + LENGTH - 1})


def _sorted_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort whole buckets together until a block is full; rows come ordered by bucket."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if held["piece"].map(len).sum() >= BLOCK_BYTES:
            ready = held["bucket"] != held["bucket"].iloc[-1]
            if ready.any():
                yield _block(held[ready])
                held = held[~ready]
    if held is not None and len(held):
        yield _block(held)


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    return later_copies(list(rows["piece"]), rows["doc"].to_numpy(), rows["start"].to_numpy())


def _merge(spans: np.ndarray) -> np.ndarray:
    """Overlapping or touching spans, each packed as ``start << 32 | stop``, joined to maximal ones."""
    spans = np.sort(spans)
    start, reach = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
    return start[new] << 32 | reach[np.append(new[1:], len(spans)) - 1]


def repeated_spans(docs: DataFrame, large_bucket: int = 4096) -> DataFrame:
    """``doc, spans``: merged byte spans that repeat an earlier part, packed as ``start << 32 | stop``.

    Different texts need different ids.  Buckets of more than ``large_bucket`` different stretches are not sorted
    as one.  Their strings of ``LENGTH`` bytes are spread by content instead.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    by_place = lambda places: (
        places.repartition("anchor")
        .sortWithinPartitions("anchor", "stretch", "doc", "start")
        .mapInPandas(_repeated, f"{PLACE}, again boolean")
    )
    found = materialize(spark, by_place(texts.mapInPandas(_places, PLACE)), "repeated-anchors")
    kinds = found.where("NOT again").distinct()
    counts = kinds.groupBy("anchor").count().where("count > 1")
    place = F.array("anchor", F.col("start").cast("long"), F.col("size").cast("long"), (F.col("count") > large_bucket).cast("long"))
    wanted = kinds.join(counts, "anchor").groupBy("doc").agg(F.flatten(F.collect_list(place)).alias("cuts"))
    wanted = materialize(spark, wanted, "suffix-places")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, cuts in zip(batch["doc"], batch["text"], batch["cuts"], strict=True):
                raw = (text or "").encode()
                for anchor, start, size, large in zip(*[iter(cuts.tolist())] * 4, strict=True):
                    piece = raw[start : start + size]
                    if not large:
                        out.append((anchor, doc, start, piece))
                    elif len(piece) >= LENGTH:
                        sums, down = _prefix_hashes(np.frombuffer(piece, np.uint8))
                        names = mix((sums[LENGTH:] - sums[:-LENGTH]) * down[: len(piece) - LENGTH + 1]).view(np.int64)
                        out += [(int(name), doc, start + i, None) for i, name in enumerate(names)]
            yield pd.DataFrame(out, columns=["bucket", "doc", "start", "piece"])

    pieces = materialize(
        spark,
        texts.join(broadcast_if_small(wanted), "doc").mapInPandas(cut, "bucket long, doc long, start long, piece binary"),
        "suffix-pieces",
    )
    blocks = pieces.where("piece IS NOT NULL").repartition("bucket").sortWithinPartitions("bucket")
    strings = pieces.where("piece IS NULL").selectExpr(
        "bucket AS anchor", "bucket AS stretch", "doc", "cast(start AS int) AS start", f"{LENGTH} AS size"
    )
    again = found.where("again").union(by_place(strings).where("again"))
    later = again.selectExpr("doc", "start", "start + size AS stop").union(
        blocks.mapInPandas(_sorted_blocks, "doc long, start long, stop long")
    )

    @F.pandas_udf("array<long>")
    def merged(spans: pd.Series) -> pd.Series:
        return spans.map(_merge)

    packed = F.collect_list(F.shiftleft("start", 32).bitwiseOR(F.col("stop")))
    return later.withColumn("start", F.col("start").cast("long")).groupBy("doc").agg(packed.alias("spans")).select("doc", merged("spans").alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text``) with what is left of each text without its repeated spans.

    A byte goes if a string of ``LENGTH`` bytes covers it that also starts
    earlier: in a document with a smaller id, or before in the same one.  All
    strings are judged on the input.  Adds ``n_bytes``, ``n_removed``,
    ``n_spans`` and ``kept`` (binary, as a span may end inside a character).
    Null text counts as empty; documents without an id come last.  Different
    texts with the same id, or without one, are documents of their own; rows
    that repeat both id and text count as one place and lose the same spans.
    """
    placed = with_place(docs)
    spans = materialize(docs.sparkSession, repeated_spans(placed.select(F.col("_place").alias("doc_id"), "text")), "repeated-spans")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def strip(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = []
        for text, cuts in zip(texts, gone, strict=True):
            raw, kept, at, removed, n = (text or "").encode(), [], 0, 0, 0
            for cut in cuts if cuts is not None else ():
                start, stop = int(cut) >> 32, min(int(cut) & 0xFFFFFFFF, len(raw))
                if start < stop:
                    kept.append(raw[at:start])
                    at, removed, n = stop, removed + stop - start, n + 1
            rows.append((len(raw), removed, n, b"".join([*kept, raw[at:]])))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return (
        placed.alias("d")
        .join(broadcast_if_small(spans, 500_000).alias("s"), F.col("d._place") == F.col("s.doc"), "left")
        .select("d.*", strip(F.col("d.text"), F.col("s.spans")).alias("_left"))
        .select(*[F.col(f"`{c}`") for c in docs.columns], "_left.*")
    )

"""Mine hard negatives: close vectors of other labels, found through rotated one-bit codes.

Every vector is turned by a fixed random rotation and coded by the signs of
its components.  The stored alignment, the product of the vector with its own
code, says how far the code reaches; what it leaves over is coded again, level
by level.  For an anchor, popcounts of codes and the anchor's bit planes give
an estimate of each score, and the Cauchy-Schwarz inequality bounds how much
the left-over part can change it.  So every score has a certain interval.  Only
vectors whose interval may still matter are scored with integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.plans.common import materialize

LEVELS = 6
UNFILTERED = 2  # the intervals of these first levels are too wide to rule anything out
PLANES = 8


@lru_cache(maxsize=32)
def _rotation(size: int, level: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng([7, level]).standard_normal((size, size)))[0]


def _padded(matrix: np.ndarray) -> np.ndarray:
    """The rows as doubles, filled up to whole 64-bit words."""
    size = max(64, -(-matrix.shape[1] // 64) * 64)
    return np.pad(matrix.astype(np.float64), ((0, 0), (0, size - matrix.shape[1])))


def _words(bits: np.ndarray) -> np.ndarray:
    """Bits as columns of 64-bit words."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1).view(np.uint64).T)


def one_bit_codes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per level: each row's code, its alignment with the code, and the norm of what is left."""
    rest = _padded(matrix)
    codes, alignment, left = [], [], []
    for level in range(LEVELS):
        turn = _rotation(rest.shape[1], level)
        turned = rest @ turn
        signs, reach = turned >= 0, np.abs(turned).mean(1)
        rest = rest - np.where(signs, reach[:, None], -reach[:, None]) @ turn.T
        codes.append(_words(signs))
        alignment.append(reach)
        left.append(np.linalg.norm(rest, axis=1))
    return np.array(codes), np.array(alignment), np.array(left)


def _kth(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


class CodedBlock:
    """Vectors of one block with their labels and codes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray, codes: tuple | None = None):
        self.ids, self.labels, self.matrix = ids, labels, matrix
        self.codes, self.alignment, self.left = codes or one_bit_codes(matrix)
        self.norms = np.linalg.norm(matrix.astype(np.float64), axis=1)

    def scores_of(self, anchor: np.ndarray, rows: np.ndarray, needed: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The rows that may matter, with their exact scores.

        ``needed(lower, upper)`` marks the rows that their score intervals can't rule out.
        """
        given = _padded(anchor[None])[0]
        length, sizes = np.linalg.norm(given), self.norms[rows]
        estimate, lost = np.zeros(len(rows)), np.zeros(len(rows))
        for level in range(LEVELS):
            turned = given @ _rotation(len(given), level)
            least, step = turned.min(), max(np.ptp(turned) / (2**PLANES - 1), 1e-300)
            steps = np.rint((turned - least) / step).astype(np.int64)
            planes = _words((steps >> np.arange(PLANES)[:, None]) & 1 == 1)
            close = least + step * steps
            own, reach = self.codes[level][:, rows], self.alignment[level][rows]
            shared = np.zeros(len(rows), dtype=np.int64)
            for i in range(PLANES):
                shared += np.bitwise_count(own & planes[:, i : i + 1]).sum(0, dtype=np.int64) << i
            estimate += reach * (2 * (least * np.bitwise_count(own).sum(0, dtype=np.int64) + step * shared) - close.sum())
            lost += reach * np.abs(turned - close).sum()  # the bit planes' own rounding
            if level < UNFILTERED:
                continue
            margin = length * self.left[level][rows] + lost + 1e-9 * length * sizes + 1e-6
            kept = needed(estimate - margin, estimate + margin)
            rows, estimate, lost, sizes = rows[kept], estimate[kept], lost[kept], sizes[kept]
        return rows, self.matrix[rows] @ anchor

    def positives(self, anchor: np.ndarray, own: int, label: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` closest other rows with the anchor's label."""
        rows = np.flatnonzero((self.labels == label) & (self.ids != own))
        rows, scores = self.scores_of(anchor, rows, lambda lower, upper: upper >= _kth(lower, k))
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]

    def negatives(self, anchor: np.ndarray, label: int, bands: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each band ``(low, high)`` of scores, the ``k`` best rows of other labels inside it."""

        def needed(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
            kept = np.zeros(len(lower), dtype=bool)
            for low, high in bands:
                inside = lower[(lower >= low) & (upper <= high)]
                kept |= (upper >= max(low, _kth(inside, k))) & (lower <= high)
            return kept

        rows, scores = self.scores_of(anchor, np.flatnonzero(self.labels != label), needed)
        order = np.lexsort((self.ids[rows], -scores))
        ids, scores = self.ids[rows[order]], scores[order]
        found = [np.flatnonzero((scores >= low) & (scores <= high))[:k] for low, high in bands]
        return [(ids[at], scores[at]) for at in found]



def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    matrix = np.zeros((len(vectors), max(1, *map(len, vectors))), dtype=np.int64)
    for row, vector in zip(matrix, vectors, strict=True):
        row[: len(vector)] = vector
    return matrix


def _packed(rows: DataFrame, name: str, groups: int, extra: Callable[[pd.DataFrame, np.ndarray], dict], extra_names: list[str]) -> DataFrame:
    """One row for each of ``groups`` groups of vectors: number ``name``, ``width``, and arrays as bytes."""

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        matrix = _matrix(group["v"])
        arrays = {"ids": group["id"].to_numpy(np.int64), "labels": group["label"].to_numpy(np.int64), "matrix": matrix}
        arrays |= extra(group, matrix)
        return pd.DataFrame({name: [key[0]], "width": [matrix.shape[1]], **{n: [a.tobytes()] for n, a in arrays.items()}})

    arrays = ", ".join(f"{n} binary" for n in ["ids", "labels", "matrix", *extra_names])
    placed = rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    return placed.groupBy(name).applyInPandas(pack, f"{name} int, width int, {arrays}")


def _codes(_group: pd.DataFrame, matrix: np.ndarray) -> dict:
    return dict(zip(("codes", "alignment", "left"), one_bit_codes(matrix), strict=True))


def _positives(group: pd.DataFrame, _matrix: np.ndarray) -> dict:
    """The anchors' positives and their scores, row after row, with their number for each anchor."""
    flat = [(p["id"], p["score"]) for row in group["positives"] for p in row]
    numbers = np.array(flat, dtype=np.int64).reshape(-1, 2)
    return {"counts": group["positives"].map(len).to_numpy(np.int64), "p_ids": numbers[:, 0], "p_scores": numbers[:, 1]}


def _block(row) -> CodedBlock:
    ids, labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
    per_level = lambda data, kind: np.frombuffer(data, kind).reshape(LEVELS, -1, len(ids))
    codes = per_level(row.codes, np.uint64), per_level(row.alignment, np.float64)[:, 0], per_level(row.left, np.float64)[:, 0]
    return CodedBlock(ids, labels, np.frombuffer(row.matrix, np.int64).reshape(-1, row.width), codes)


def _search(blocks: DataFrame, parts: int, anchors: DataFrame, k: int, band: tuple[int, int] | None, batch_rows: int = 1024) -> DataFrame:
    """``anchor_id, positive_id, positive_score, id, score``: the ``k`` best finds of every block for every anchor.

    Blocks are moved once; batches of anchors, a stated part of all rows, go to
    every block.  Without ``band`` rows of the anchor's own label are sought
    and the columns on positives are null.
    """
    batches = max(1, -(-anchors.count() // batch_rows))
    extra = ["counts", "p_ids", "p_scores"] if band else []
    asked = _packed(anchors, "batch", batches, _positives if band else lambda *_: {}, extra)
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), *[F.col(c).alias(f"a_{c}") for c in asked.columns[1:]])

    def of_label(block: CodedBlock, row, anchor: np.ndarray, i: int, own: int, label: int, _start: int) -> list[tuple]:
        return [(own, None, None, *found) for found in zip(*block.positives(anchor, own, label, k), strict=True)]

    def of_others(block: CodedBlock, row, anchor: np.ndarray, i: int, own: int, label: int, start: int) -> list[tuple]:
        at = slice(start, start + np.frombuffer(row.a_counts, np.int64)[i])
        ids, scores = (np.frombuffer(data, np.int64)[at].tolist() for data in (row.a_p_ids, row.a_p_scores))
        bands = [(-(-band[0] * s // 100), band[1] * s // 100) for s in scores]
        found = block.negatives(anchor, label, bands, k)
        return [(own, p, s, *one) for p, s, many in zip(ids, scores, found, strict=True) for one in zip(*many, strict=True)]

    find = of_others if band else of_label

    def search(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for group in groups for r in group.itertuples()):
            block, width = _block(row), max(row.width, row.a_width)
            block.matrix = np.pad(block.matrix, ((0, 0), (0, width - row.width)))
            matrix = np.pad(np.frombuffer(row.a_matrix, np.int64).reshape(-1, row.a_width), ((0, 0), (0, width - row.a_width)))
            ids, labels = np.frombuffer(row.a_ids, np.int64).tolist(), np.frombuffer(row.a_labels, np.int64).tolist()
            starts = np.cumsum([0, *np.frombuffer(row.a_counts, np.int64)]) if band else [0] * len(ids)
            found = [hit for i, own in enumerate(ids) for hit in find(block, row, matrix[i], i, own, labels[i], starts[i])]
            yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "id", "score"], dtype="Int64")

    # The number of tasks is stated, as these few bytes mean much work.
    pairs = blocks.repartition(parts, "part").join(asked.repartition(parts, "part"), "part")
    return pairs.mapInPandas(search, "anchor_id long, positive_id long, positive_score long, id long, score long")


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    block_rows: int = 4096,
) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels that aren't too close.

    ``vectors`` has ``id long``, ``label`` (whole numbers) and ``v array<long>``;
    further columns are ignored.  ``anchors`` is a condition on these columns that picks the
    anchors.  An anchor's positives are the ``positives`` other rows of its label with the highest inner products.
    Negatives are rows of other labels whose product lies between the two
    percentages ``band`` of the positive's.  Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, all there are if fewer than asked for.  Rows without id,
    label or vector take no part; of rows that share an id the one with the
    smallest label and vector counts; shorter vectors count as filled up with zeros.
    """
    spark = vectors.sparkSession
    usable = vectors.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL")
    single = usable.groupBy(F.col("id").cast("long").alias("id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "v")).alias("row"))
    vectors = materialize(spark, single.select("id", "row.*"), "labelled-vectors")
    parts = max(1, -(-vectors.count() // block_rows))
    blocks = materialize(spark, _packed(vectors, "part", parts, _codes, ["codes", "alignment", "left"]), "coded-blocks")
    asked = vectors.where(anchors)

    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    close = _search(blocks, parts, asked, positives, None).withColumn("rank", best("anchor_id")).where(F.col("rank") <= positives)
    close = close.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    paired = materialize(spark, asked.join(close, "id"), "anchors-with-positives")
    found = _search(blocks, parts, paired, negatives, band).withColumn("rank", best("anchor_id", "positive_id"))
    return found.where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

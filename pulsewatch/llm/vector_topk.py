"""Exact top-k by inner product over an impact-ordered index, score at a time.

The index holds bounded blocks of vectors.  In a block every dimension has its
vectors sorted by value and cut into segments with known least and largest
value.  Queries read the segments of all dimensions by descending impact, many
queries at once, and narrow each vector's score bounds.  A query stops when all
but a few vectors provably miss the top k; only the rest is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.plans.common import materialize

SEGMENTS = 8
STEPS = 4  # in which a block's dimensions are read
QUERIES_AT_ONCE = 128


def quantised(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null for vectors with null or non-finite components."""
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Blocks of about ``rows`` vectors: ``name`` (number), ``ids`` and ``matrix`` as bytes, ``width``."""
    blocks = max(1, -(-vectors.count() // rows))

    def pack(key, batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("id")
        width = int(batch["v"].map(len).max())
        matrix = np.zeros((len(batch), width), dtype=np.int64)
        for i, v in enumerate(batch["v"]):
            matrix[i, : len(v)] = v
        return pd.DataFrame({name: [key[0]], "ids": [batch["id"].to_numpy(np.int64).tobytes()], "matrix": [matrix.tobytes()], "width": [width]})

    return (
        vectors.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .groupBy(name)
        .applyInPandas(pack, f"{name} int, ids binary, matrix binary, width int")
    )


class ImpactBlock:
    """One index block: segments of every dimension, ordered by value."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        order = np.argsort(matrix, axis=0, kind="stable")
        cuts = np.unique(np.linspace(0, len(ids), SEGMENTS + 1).astype(int))
        # The middle and half the width of the segment that holds each value.
        self.middle, self.reach = np.empty(matrix.shape), np.empty(matrix.shape)
        for members in (order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)):
            low, high = (np.take_along_axis(matrix, members[[end]], 0).astype(float) for end in (0, -1))
            np.put_along_axis(self.middle, members, (low + high) / 2, 0)
            np.put_along_axis(self.reach, members, (high - low) / 2, 0)
        self.low, self.high = matrix.min(0).astype(float), matrix.max(0).astype(float)

    def top(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of the ``k`` best vectors whose id is not its ``own``."""
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            allowed = self.ids != own[some, None]
            if len(self.ids) > 4 * k + 1:
                allowed = self._possible(queries[some].astype(float), allowed, k)
            for query, row in zip(queries[some], allowed, strict=True):
                left = np.flatnonzero(row)
                scores = self.matrix[left] @ query
                if len(left) > k:  # ties with the last place stay until ids are compared
                    kept = scores >= np.partition(scores, -k)[-k]
                    left, scores = left[kept], scores[kept]
                best = np.lexsort((self.ids[left], -scores))[:k]
                yield self.ids[left[best]], scores[best]

    def _possible(self, queries: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
        """For each query, the vectors that may be among the top ``k`` when the proof for all others is complete."""
        size = np.abs(queries)
        # Until a dimension is read, its values lie between its extremes.
        middle, reach = queries * (self.low + self.high) / 2, size * (self.high - self.low) / 2
        by_impact = np.argsort(-reach.sum(0), kind="stable")
        rounding = 1e-12 * (np.abs(middle) + reach).sum(1, keepdims=True)
        open_, known, spread = np.arange(len(queries)), np.zeros(allowed.shape), np.zeros(allowed.shape)
        unread = by_impact
        for dims in np.array_split(by_impact, STEPS):
            unread = unread[len(dims) :]
            known[open_] += queries[np.ix_(open_, dims)] @ self.middle[:, dims].T
            spread[open_] += size[np.ix_(open_, dims)] @ self.reach[:, dims].T
            # What is unread moves all vectors' bounds alike: apart by twice its reach.
            lower = np.where(allowed[open_], known[open_] - spread[open_], -np.inf)
            bar = np.partition(lower, -k, axis=1)[:, [-k]] - 2 * reach[np.ix_(open_, unread)].sum(1, keepdims=True) - rounding[open_]
            allowed[open_] &= known[open_] + spread[open_] >= bar
            open_ = open_[allowed[open_].sum(1) > 4 * k]
            if not len(open_):
                break
        return allowed


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, index_rows: int = 4096, query_rows: int = 1024
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows of ``vectors`` for each query.

    Both inputs have ``id long`` and ``v array<long>``.  Ties go to the smaller
    id, and rows with the query's own id are no candidates.  Null vectors take
    no part, shorter ones count as padded with zeros.  Repeated queries answer
    once.  With fewer than ``k`` candidates all are returned.
    """
    spark = vectors.sparkSession
    present = lambda df: materialize(spark, df.select("id", "v").where("id IS NOT NULL AND v IS NOT NULL"), "vectors")
    index = materialize(spark, _packed(present(vectors), index_rows, "part"), "impact-index")
    asked = materialize(spark, _packed(present(queries).dropDuplicates(["id"]), query_rows, "batch"), "query-blocks")

    # Every block of the stated queries meets every block of the index.
    batches = asked.count()
    pairs = index.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(max(batches, 1) - 1)))).join(
        asked.select("batch", F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"), F.col("width").alias("q_width")), "batch"
    )

    def search(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in rows for r in batch.itertuples()):
            width = max(row.width, row.q_width)
            unpack = lambda ids, data, own: (
                np.frombuffer(ids, np.int64),
                np.pad(np.frombuffer(data, np.int64).reshape(-1, own), ((0, 0), (0, width - own))),
            )
            block = ImpactBlock(*unpack(row.ids, row.matrix, row.width))
            own, queries = unpack(row.q_ids, row.q_matrix, row.q_width)
            found = [(q, *best) for q, best in zip(own, block.top(queries, own, k), strict=True)]
            yield pd.DataFrame(
                {
                    "query_id": np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]),
                    "vec_id": np.concatenate([ids for _, ids, _ in found]),
                    "score": np.concatenate([scores for _, _, scores in found]),
                }
            )

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # stated, as these few bytes mean much work
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        pairs.repartition(tasks, "batch", "part")
        .mapInPandas(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

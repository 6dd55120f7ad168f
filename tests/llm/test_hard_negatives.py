"""Hard negatives and their score intervals against plain matrix products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsewatch.llm.hard_negatives import CodedBlock, mine_hard_negatives

SCHEMA = "id long, label int, v array<long>, score string"


def plain(rows, is_anchor, positives=5, negatives=3):
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 1))
    width = max(len(r[2]) for r in rows)
    vectors = np.array([[*r[2], *[0] * (width - len(r[2]))] for r in rows])
    found = []
    for i in np.flatnonzero(is_anchor(ids)):
        scores = vectors @ vectors[i]
        best = lambda at: at[np.lexsort((ids[at], -scores[at]))]
        for p in best(np.flatnonzero((labels == labels[i]) & (ids != ids[i])))[:positives]:
            inside = (labels != labels[i]) & (50 * scores[p] <= 100 * scores) & (100 * scores <= 95 * scores[p])
            found += [(ids[i], ids[p], rank + 1, ids[n], scores[p], scores[n]) for rank, n in enumerate(best(np.flatnonzero(inside))[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [4096, 70])
def test_equal_to_matrix_products(spark, block_rows):
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(12, 70))
    rows = [(i, int(chance.integers(4)), (200 * (centres[i % 12] + chance.normal(size=70))).astype(int).tolist(), "x") for i in range(400)]
    rows += [(1000 + i, i % 4, rows[0][2], "x") for i in range(40)]  # many equal vectors
    rows += [(2000, 1, [5], "x"), (2001, 2, [], "x"), (2002, 1, [0] * 70, "x")]
    unusable = [(None, 1, [1], "x"), (2003, None, [1], "x"), (2004, 1, None, "x"), rows[3]]
    got = mine_hard_negatives(spark.createDataFrame(rows + unusable, SCHEMA), F.col("id") % 20 == 0, block_rows=block_rows)
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda ids: ids % 20 == 0)


def test_intervals_leave_few_vectors_to_score():
    chance = np.random.default_rng(4)
    matrix = (256 * chance.normal(size=(5000, 64)) / 8).astype(np.int64)
    labels = chance.integers(0, 10, 5000)
    block = CodedBlock(np.arange(5000), labels, matrix)
    scores = matrix @ matrix[0]

    def wanted(lower, upper):
        assert (lower <= scores[left[-1]]).all() and (scores[left[-1]] <= upper).all()
        kept = upper >= np.partition(lower, -10)[-10]
        left.append(left[-1][kept])
        return kept

    left = [np.arange(5000)]
    rows, exact = block.scores_of(matrix[0], left[0], wanted)
    assert (exact == scores[rows]).all() and len(rows) < 500
    assert set(np.argsort(-scores)[:10]) <= set(rows)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []

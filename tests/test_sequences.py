import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsewatch.operators import sequences


def _series(spark, lengths, nulls=(), gaps=()):
    rows = []
    for sid, n in lengths.items():
        for p in range(n):
            if (sid, p) in gaps:
                continue
            rows.append((sid, p * 3, None if (sid, p) in nulls else float(p)))
    return spark.createDataFrame(rows, "series_id bigint, pos bigint, value double")


def test_window_counts_and_contents(spark):
    df = _series(spark, {1: 10, 2: 11, 3: 300})
    got = sequences.sliding_windows(df, 10).collect()
    counts = {}
    for r in got:
        counts[r.series_id] = counts.get(r.series_id, 0) + 1
    assert counts == {2: 1, 3: 290}
    w = {(r.series_id, r.pos): r for r in got}
    assert w[(3, 0)].sequence == [float(i) for i in range(10)] and w[(3, 0)].end_pos == 27


def test_small_chunks_give_the_same_windows(spark):
    df = _series(spark, {1: 100, 2: 37}, nulls={(1, 50)}, gaps={(2, 5), (2, 6)})
    a = sorted(map(tuple, sequences.sliding_windows(df, 10).collect()))
    b = sorted(map(tuple, sequences.sliding_windows(df, 10, chunk=12).collect()))
    assert a == b
    assert not any(p in range(41 * 3, 51 * 3) and s == 1 for s, p, _, _ in a)
    assert len([r for r in a if r[0] == 2]) == 35 - 10


def test_offsets_add_up(spark):
    pts = spark.createDataFrame([(1, 0, 1.0), (1, 1, None), (1, 2, 3.0)], "series_id bigint, pos bigint, value double")
    off = spark.createDataFrame([(1, 0, 2.0), (1, 0, 0.5), (1, 1, 9.0), (1, 7, 4.0)], "series_id bigint, pos bigint, delta double")
    got = sorted(map(tuple, sequences.add_offsets(pts, off).collect()))
    assert got == [(1, 0, 3.5), (1, 1, None), (1, 2, 3.0)]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0.0, 0.5, 1.0, 1.0, 0.99]], "error double")
    rows = sequences.histogram(df, "error", 4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 0, 1, 3]
    same = spark.createDataFrame([(2.0,), (2.0,)], "error double")
    rows = sequences.histogram(same, "error", 50).orderBy("bin").collect()
    assert rows[0]["count"] == 2 and sum(r["count"] for r in rows) == 2 and len(rows) == 50


def test_flags_are_strictly_above(spark):
    errs = spark.createDataFrame([(1, i, 1.0) for i in range(20)] + [(1, 20, 50.0), (2, 0, 3.0)],
                                 "series_id bigint, pos bigint, error double")
    flagged = sequences.flag_above(errs).collect()
    assert [(r.series_id, r.pos) for r in flagged] == [(1, 20)]


@pytest.fixture()
def no_merging(spark):
    """Keep Spark from merging small partitions and files, as it does by size."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "16k", "spark.sql.files.openCostInBytes": "16k"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_wide_positions_spread_over_tasks(spark, no_merging):
    chance = np.random.default_rng(6)
    steps = np.cumsum(chance.choice([1, 10**6, 10**12], 20_000)) - 10**15
    rows = [(1, int(p), float(i)) for i, p in enumerate(steps)] + [(None, int(p), 0.5) for p in range(5)] + [(2, 7, 1.0)]
    points = spark.createDataFrame(rows, "series_id long, pos long, value double").repartition(5)
    numbered = sequences.row_numbers(points)
    got = {(r.series_id, r.pos): (r["__idx"], r["__n"]) for r in numbered.collect()}
    assert got == {(s, p): (i, n) for s, n in ((1, 20_000), (None, 5), (2, 1)) for i, p in enumerate(q for t, q, _ in rows if t == s)}
    largest = max(r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect())
    assert largest < 10_000
    windows = sequences.sliding_windows(points, size=10, chunk=1000)
    firsts = [r.sequence[0] for r in windows.where("series_id = 1").orderBy("pos").collect()]
    assert firsts == [float(i) for i in range(20_000 - 10)]

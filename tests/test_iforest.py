import math

import numpy as np
import pandas as pd

from pulsewatch.operators.iforest import IsolationForest, IsolationForestModel, average_path, fit_trees

FEATURES = ["a", "b"]


def _brute_score(nodes: pd.DataFrame, x: dict, psi: int) -> float:
    tree = {(r.tree_id, r.node_id): r for r in nodes.itertuples()}
    hs = []
    for t in sorted(nodes.tree_id.unique()):
        n, d = 1, 0
        while isinstance(tree[(t, n)].feature, str):
            r = tree[(t, n)]
            n = 2 * n if x[r.feature] <= r.split else 2 * n + 1
            d += 1
        hs.append(d + average_path(tree[(t, n)].size))
    return 2 ** (-(sum(hs) / len(hs)) / average_path(psi))


def _data(spark, n=300, outliers=3):
    rng = np.random.default_rng(5)
    rows = [(i, float(rng.normal()), float(rng.normal())) for i in range(n)]
    rows += [(n + k, 12.0 + k, -12.0) for k in range(outliers)]
    return spark.createDataFrame(rows, "row_id bigint, a double, b double")


def test_hand_worked_path_length():
    assert average_path(1) == 0 and average_path(2) == 1
    assert abs(average_path(256) - (2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)) < 1e-12


def test_fit_laws_and_scores_match_brute_force(spark):
    df = _data(spark)
    nodes_df, psi = fit_trees(df, FEATURES, 0, 20, 64, seed=42, key=["row_id"])
    nodes = nodes_df.toPandas()
    assert psi == 64 and sorted(nodes.tree_id.unique()) == list(range(20))
    for t, tree in nodes.groupby("tree_id"):
        by_id = {r.node_id: r for r in tree.itertuples()}
        assert by_id[1].size == 64
        for r in tree.itertuples():
            if isinstance(r.feature, str):
                assert by_id[2 * r.node_id].size + by_id[2 * r.node_id + 1].size == r.size
            assert math.floor(math.log2(r.node_id)) <= 6
    model = IsolationForestModel(nodes, FEATURES, psi, 0.6)
    got = {r.row_id: r.score for r in model.transform(df).collect()}
    pdf = df.toPandas()
    for r in pdf.itertuples():
        assert abs(got[r.row_id] - _brute_score(nodes, {"a": r.a, "b": r.b}, psi)) < 1e-12
    top = sorted(got, key=got.get, reverse=True)[:3]
    assert set(top) == {300, 301, 302}


def test_fit_is_partition_independent_and_grow_equals_fit(spark):
    df = _data(spark)
    est = IsolationForest(FEATURES, num_trees=10, sample_size=32, key=["row_id"])
    a = est.fit_nodes(df.repartition(1))[0].toPandas().sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    b = est.fit_nodes(df.repartition(7))[0].toPandas().sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    first = est.fit_nodes(df, 0, 5)[0].toPandas()
    more = est.fit_nodes(df, 5, 5)[0].toPandas()
    grown = pd.concat([first, more]).sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(grown, a)


def test_constant_rows_score_half_and_nothing_flagged(spark):
    df = spark.createDataFrame([(i, 1.0, 2.0) for i in range(50)], "row_id bigint, a double, b double")
    model = IsolationForest(FEATURES, num_trees=5, sample_size=16, contamination=0.1, key=["row_id"]).fit(df)
    out = model.transform(df).collect()
    assert {r.score for r in out} == {0.5} and {r.prediction for r in out} == {1.0}


def test_one_and_two_rows_and_nulls(spark):
    one = spark.createDataFrame([(1, 1.0, 2.0), (2, None, 1.0)], "row_id bigint, a double, b double")
    model = IsolationForest(FEATURES, num_trees=3, key=["row_id"]).fit(one)
    rows = {r.row_id: r for r in model.transform(one).collect()}
    assert rows[1].score == 0.5 and rows[2].score is None and rows[2].prediction is None
    two = spark.createDataFrame([(1, 1.0, 2.0), (2, 3.0, 1.0)], "row_id bigint, a double, b double")
    model = IsolationForest(FEATURES, num_trees=3, key=["row_id"]).fit(two)
    assert all(abs(r.score - 0.5) < 1e-12 for r in model.transform(two).collect())


def test_save_and_load_score_identically(spark, tmp_dir):
    df = _data(spark, 100)
    model = IsolationForest(FEATURES, num_trees=8, sample_size=32, key=["row_id"]).fit(df)
    model.save(spark, tmp_dir)
    again = IsolationForestModel.load(spark.newSession(), tmp_dir)
    a = sorted(map(tuple, model.transform(df).select("row_id", "score", "prediction").collect()))
    b = sorted(map(tuple, again.transform(df).select("row_id", "score", "prediction").collect()))
    assert a == b


def test_uneven_trees_and_missing_splits():
    from pulsewatch.operators.iforest import _compile, _walk_tables, path_lengths

    rows = [(0, 1, "a", 5.0, 9), (0, 2, None, None, 1), (0, 3, "b", None, 8), (0, 6, None, None, 1), (0, 7, "a", 7.0, 7), (0, 14, None, None, 1), (0, 15, None, None, 1)]
    arrays = _compile(pd.DataFrame(rows, columns=["tree_id", "node_id", "feature", "split", "size"]), ["a", "b"])
    assert path_lengths(arrays, np.array([[5.0, 0], [6, 0], [np.inf, 0], [-np.inf, 0]])).tolist() == [1, 3, 3, 1]
    assert _walk_tables(arrays)[2][0, 8] == 1  # the first leaf's length, carried down to the last level

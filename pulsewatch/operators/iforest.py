"""Isolation forests (Liu, Ting and Zhou, ICDM 2008) fitted and applied on Spark.

Storage
    A forest is a node table ``tree_id, node_id, feature, split, size``:
    the root is node 1, node i's children are 2i (rows with value <= split)
    and 2i + 1; leaves have no feature.  Settings (feature names, sample
    size, threshold) travel with it.

Fitting without multiplying rows by trees
    Every usable row has a place in a seeded hash order.  Tree ``t`` starts at
    its own seeded point and takes the next ``psi`` rows, wrapping round, so
    it sees ``psi`` distinct rows drawn uniformly from all of them.  A tree's
    sample depends only on the seed and the data, so trees can be built in
    any order: growing a forest in steps equals fitting it at once.
    Trees are built on executors, one group of ``psi`` rows per tree.

Scoring
    The node arrays (at most 2**(depth+1) slots per tree) are broadcast once
    and an iterator pandas UDF walks all trees level by level over Arrow
    batches with NumPy; the verdict is a plain column comparison afterwards.
"""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.functions.hashing import stable_hash
from pulsewatch.operators.verdicts import verdict

EULER_GAMMA = 0.5772156649
DEFAULT_FEATURES = ["signal_1", "signal_2", "signal_3", "epoch"]
NODE_COLUMNS = ["tree_id", "node_id", "feature", "split", "size"]
NODE_SCHEMA = "tree_id bigint, node_id bigint, feature string, split double, size bigint"
# A stored forest is collected to build the broadcast arrays; refuse absurd ones.
MAX_NODES = 8_000_000


def average_path(m: float) -> float:
    """c(m): the average unsuccessful-search path length in a BST of m keys."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def _average_path_array(sizes: np.ndarray) -> np.ndarray:
    sizes = sizes.astype(np.float64)
    out = np.zeros_like(sizes)
    two = sizes == 2
    big = sizes > 2
    out[two] = 1.0
    m = sizes[big]
    out[big] = 2.0 * (np.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m
    return out


# --------------------------------------------------------------------------- model


class IsolationForestModel:
    """A fitted or stored forest with its settings."""

    def __init__(self, nodes: pd.DataFrame, feature_names: list[str], sample_size: int, threshold: float | None):
        self.nodes = nodes[NODE_COLUMNS].sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        self.feature_names = list(feature_names)
        self.sample_size = int(sample_size)
        self.threshold = None if threshold is None or (isinstance(threshold, float) and math.isnan(threshold)) else float(threshold)
        self._arrays = None
        self._broadcast = None

    @property
    def num_trees(self) -> int:
        return int(self.nodes["tree_id"].nunique())

    # ---- arrays for scoring
    def arrays(self) -> dict:
        if self._arrays is None:
            self._arrays = _compile(self.nodes, self.feature_names)
        return self._arrays

    def score_column(self, spark: SparkSession, features: list[Column] | None = None) -> Column:
        """A column with each row's anomaly score in (0, 1]; NULL on a NULL feature."""
        if self._broadcast is None:
            payload = dict(self.arrays())
            payload["c_psi"] = average_path(self.sample_size)
            self._broadcast = spark.sparkContext.broadcast(payload)
        udf = _score_udf(self._broadcast)
        cols = features or [F.col(c).cast("double") for c in self.feature_names]
        return udf(F.struct(*[c.alias(f"f{i}") for i, c in enumerate(cols)]))

    def transform(self, df: DataFrame, score_col: str = "score", prediction_col: str = "prediction") -> DataFrame:
        """Add ``score`` and ``prediction`` (-1.0 above the threshold, else 1.0)."""
        missing = [c for c in self.feature_names if c not in df.columns]
        if missing:
            raise ValueError(f"input lacks model features {missing}")
        spark = df.sparkSession
        scored = df.withColumn(score_col, self.score_column(spark))
        return scored.withColumn(prediction_col, verdict(F.col(score_col), self.threshold))

    # ---- persistence
    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``nodes/`` (Parquet) and ``model.json`` (settings, signature)."""
        nodes = spark.createDataFrame(self.nodes.astype({"split": "float64"}), NODE_SCHEMA)
        nodes.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "nodes"))
        meta = {
            "kind": "iforest",
            "feature_names": self.feature_names,
            "sample_size": self.sample_size,
            "threshold": self.threshold,
            "num_trees": self.num_trees,
            "signature": {
                "inputs": [{"name": n, "type": "double"} for n in self.feature_names],
                "outputs": [{"name": "prediction", "type": "double"}],
            },
        }
        _write_text(spark, os.path.join(path, "model.json"), json.dumps(meta))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        meta = json.loads(_read_text(spark, os.path.join(path, "model.json")))
        nodes = spark.read.parquet(os.path.join(path, "nodes"))
        return cls(_collect_nodes(nodes), meta["feature_names"], meta["sample_size"], meta["threshold"])


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r["value"] for r in spark.read.text(path).collect())


def _collect_nodes(nodes: DataFrame) -> pd.DataFrame:
    n = nodes.count()
    if n > MAX_NODES:
        raise ValueError(f"forest has {n} nodes, more than the {MAX_NODES} that can be broadcast")
    return nodes.select(*NODE_COLUMNS).toPandas()


def load_stored_forest(
    spark: SparkSession, root: str, model_name: str, version: int, registry: str | None = None
) -> IsolationForestModel:
    """A forest version from the ``model_versions`` and ``forest_nodes`` tables, or from its folder in the registry."""
    from pulsewatch.operators.registry import version_info
    from pulsewatch.sources.tables import read_table

    info = version_info(spark, root, model_name, version, registry)
    if info.get("kind") != "iforest":
        raise ValueError(f"{model_name} v{version} is not an isolation forest")
    if info.get("model_path"):
        return IsolationForestModel.load(spark, info["model_path"])
    nodes = (
        read_table(spark, root, "forest_nodes")
        .where((F.col("model_name") == model_name) & (F.col("version") == version))
        .dropDuplicates(["tree_id", "node_id"])
    )
    return IsolationForestModel(_collect_nodes(nodes), list(info["feature_names"]), info["sample_size"], info["threshold"])


# --------------------------------------------------------------------------- scoring


def _compile(nodes: pd.DataFrame, feature_names: list[str]) -> dict:
    """Dense per-tree arrays indexed by node id."""
    tree_ids = np.sort(nodes["tree_id"].unique())
    tree_pos = {t: i for i, t in enumerate(tree_ids)}
    max_node = int(nodes["node_id"].max()) if len(nodes) else 1
    depth = int(math.floor(math.log2(max_node)))
    slots = 2 ** (depth + 1)
    n_trees = len(tree_ids)
    feat = np.full((n_trees, slots), -1, dtype=np.int32)
    split = np.zeros((n_trees, slots), dtype=np.float64)
    leaf_h = np.zeros((n_trees, slots), dtype=np.float64)
    t = nodes["tree_id"].map(tree_pos).to_numpy()
    nid = nodes["node_id"].to_numpy().astype(np.int64)
    fidx = {name: i for i, name in enumerate(feature_names)}
    names = nodes["feature"]
    is_inner = names.notna().to_numpy()
    feat[t[is_inner], nid[is_inner]] = names[is_inner].map(fidx).to_numpy().astype(np.int32)
    split[t[is_inner], nid[is_inner]] = nodes["split"].to_numpy()[is_inner]
    node_depth = np.floor(np.log2(nid)).astype(np.float64)
    leaf = ~is_inner
    leaf_h[t[leaf], nid[leaf]] = node_depth[leaf] + _average_path_array(nodes["size"].to_numpy()[leaf])
    return {"feat": feat, "split": split, "leaf_h": leaf_h, "depth": depth, "n_trees": n_trees}


def _walk_tables(arrays: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and split of every inner slot, and path lengths of the last level, for walks of one fixed depth.

    Below a leaf, every value goes left, so each walk ends under its leaf and
    no step has to ask whether it is still inside the tree.
    """
    feat, split, last = arrays["feat"].astype(np.intp), arrays["split"].copy(), arrays["leaf_h"].copy()
    leaf = feat < 0
    feat[leaf], split[leaf] = 0, np.inf
    for level in range(arrays["depth"]):
        above = slice(2**level, 2 ** (level + 1))
        below = slice(2 ** (level + 1), 2 ** (level + 2), 2)
        last[:, below] = np.where(leaf[:, above], last[:, above], last[:, below])
        leaf[:, below] |= leaf[:, above]
        # What follows a leaf is a leaf too.
        feat[:, below][leaf[:, below]], split[:, below][leaf[:, below]] = 0, np.inf
    return feat, split, last


def path_lengths(arrays: dict, x: np.ndarray, block: int = 64, rows: int = 4096) -> np.ndarray:
    """Sum over trees of the path length h(x) for each row of ``x``, which holds no NaN.

    One tree at a time takes a few thousand rows down, so all numbers of a step stay in the processor's cache.
    """
    if "walk" not in arrays:
        arrays["walk"] = _walk_tables(arrays)
    feat, split, last = arrays["walk"]
    total = np.zeros(len(x), dtype=np.float64)
    for begin in range(0, len(x), rows):
        part = np.ascontiguousarray(x[begin : begin + rows])
        values, n = part.ravel(), len(part)
        first = np.arange(n, dtype=np.intp) * part.shape[1]
        node, at = np.empty(n, dtype=np.intp), np.empty(n, dtype=np.intp)
        value, cut, right = np.empty(n), np.empty(n), np.empty(n, dtype=bool)
        for start in range(0, len(feat), block):
            found = np.empty((n, min(block, len(feat) - start)))
            for tree in range(start, start + found.shape[1]):
                node.fill(1)
                for _ in range(arrays["depth"]):
                    np.take(feat[tree], node, out=at, mode="clip")
                    np.add(at, first, out=at)
                    np.take(values, at, out=value, mode="clip")
                    np.take(split[tree], node, out=cut, mode="clip")
                    np.less_equal(value, cut, out=right)
                    np.logical_not(right, out=right)  # a missing split sends all values right
                    np.add(node, node, out=node)
                    np.add(node, right, out=node)
                found[:, tree - start] = last[tree][node]
            total[begin : begin + n] += found.sum(axis=1)
    return total


def score_matrix(arrays: dict, x: np.ndarray) -> np.ndarray:
    """Scores for a dense feature matrix; NaN where any feature is missing."""
    ok = ~np.isnan(x).any(axis=1)
    out = np.full(x.shape[0], np.nan)
    if ok.any():
        mean_h = path_lengths(arrays, x[ok]) / arrays["n_trees"]
        c = arrays["c_psi"]
        out[ok] = 0.5 if c == 0 else np.power(2.0, -mean_h / c)
    return out


_CACHE: dict = {}


def _score_udf(bc):
    bc_id = uuid.uuid4().hex

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        arrays = _CACHE.get(bc_id)
        if arrays is None:
            _CACHE.clear()
            arrays = _CACHE[bc_id] = bc.value
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            yield pd.Series(score_matrix(arrays, x))

    return score.asNondeterministic()


# --------------------------------------------------------------------------- fitting


def _tree_rows(usable: DataFrame, trees: DataFrame, n: int, psi: int, seed: int, key: list[str]) -> DataFrame:
    """``psi`` rows for each tree: the next ones in hash order from the tree's own seeded point.

    Rows and trees meet in cells of the hash range that hold about ``psi``
    rows, so a row is compared with few trees, however large the table is.
    If a tree's stretch holds too few rows, all stretches are widened.
    """
    spark = usable.sparkSession
    unit = lambda h: F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
    rows = usable.withColumn("__u", unit(stable_hash(seed, *key)))
    starts = trees.withColumn("__start", unit(stable_hash(seed, F.lit("tree"), F.col("tree_id"))))
    width = (psi + 8 * math.sqrt(psi) + 8) / n
    while True:
        cells = max(1, math.floor(1 / width))
        touched = F.sequence(F.floor(F.col("__start") * cells), F.floor((F.col("__start") + min(width, 1.0)) * cells))
        reach = starts.withColumn("__cell", F.explode(F.array_distinct(F.transform(touched, lambda c: F.pmod(c, F.lit(cells))))))
        ahead = F.col("__u") - F.col("__start")
        met = (
            rows.withColumn("__cell", F.least(F.floor(F.col("__u") * cells), F.lit(cells - 1)))
            .join(F.broadcast(reach), "__cell")  # a few rows per tree
            .withColumn("__ahead", F.when(ahead < 0, ahead + 1).otherwise(ahead))
            .where(F.col("__ahead") <= width)
        )
        order = Window.partitionBy("tree_id").orderBy("__ahead", *key)
        picked = met.withColumn("__pos", F.row_number().over(order)).where(F.col("__pos") <= psi)
        picked = _materialize(spark, picked.drop("__u", "__cell", "__start", "__ahead"))
        if width >= 1 or picked.count() == psi * trees.count():
            return picked
        width *= 2


def fit_trees(
    df: DataFrame,
    features: list[str] | None = None,
    first_tree: int = 0,
    num_trees: int = 1000,
    sample_size: int = 256,
    seed: int = 42,
    key: list[str] | None = None,
) -> tuple[DataFrame, int]:
    """Node rows for trees ``first_tree`` .. ``first_tree + num_trees - 1``, and psi.

    Rows with a NULL feature are skipped.  ``key`` identifies rows for the
    seeded choice (default: the feature columns).
    """
    spark = df.sparkSession
    features = features or DEFAULT_FEATURES
    key = key or features
    usable = df.select(*[c for c in key if c not in features], *[F.col(c).cast("double").alias(c) for c in features])
    usable = usable.dropna(subset=features)
    n = usable.count()
    psi = int(min(sample_size, n))
    if n == 0:
        return spark.createDataFrame([], NODE_SCHEMA), 0
    trees = spark.range(first_tree, first_tree + num_trees).withColumnRenamed("id", "tree_id")
    sample = _tree_rows(usable, trees, n, psi, seed, key)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    builder = _tree_builder(features, seed, max_depth)
    nodes = sample.groupBy("tree_id").applyInPandas(builder, NODE_SCHEMA)
    return nodes, psi


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    from pulsewatch.plans.common import materialize

    return materialize(spark, df, "forest-samples")


def _tree_builder(features: list[str], seed: int, max_depth: int):
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__pos")
        tree_id = int(pdf["tree_id"].iloc[0])
        x = pdf[features].to_numpy(dtype=np.float64)
        out = []
        stack = [(1, 0, np.arange(len(x)))]
        while stack:
            node, depth, idx = stack.pop()
            size = len(idx)
            sub = x[idx]
            if size > 1 and depth < max_depth:
                lo, hi = sub.min(axis=0), sub.max(axis=0)
                varying = np.flatnonzero(hi > lo)
            else:
                varying = np.array([], dtype=int)
            if len(varying) == 0:
                out.append((tree_id, node, None, None, size))
                continue
            rng = np.random.default_rng([seed, tree_id, node])
            f = int(varying[rng.integers(len(varying))])
            cut = float(lo[f] + rng.random() * (hi[f] - lo[f]))
            if not cut < hi[f]:
                cut = float(lo[f])
            left = sub[:, f] <= cut
            out.append((tree_id, node, features[f], cut, size))
            stack.append((2 * node + 1, depth + 1, idx[~left]))
            stack.append((2 * node, depth + 1, idx[left]))
        return pd.DataFrame(out, columns=NODE_COLUMNS)

    return build


class IsolationForest:
    """Estimator: ``fit(df)`` returns an :class:`IsolationForestModel`."""

    def __init__(
        self,
        features: list[str] | None = None,
        num_trees: int = 1000,
        sample_size: int = 256,
        contamination: float = 0.005,
        seed: int = 42,
        key: list[str] | None = None,
    ):
        self.features = features or list(DEFAULT_FEATURES)
        self.num_trees = num_trees
        self.sample_size = sample_size
        self.contamination = contamination
        self.seed = seed
        self.key = key

    def fit_nodes(self, df: DataFrame, first_tree: int = 0, num_trees: int | None = None) -> tuple[DataFrame, int]:
        return fit_trees(
            df,
            self.features,
            first_tree,
            self.num_trees if num_trees is None else num_trees,
            self.sample_size,
            self.seed,
            self.key,
        )

    def fit(self, df: DataFrame, calibrate: bool = True) -> IsolationForestModel:
        nodes, psi = self.fit_nodes(df)
        model = IsolationForestModel(_collect_nodes(nodes), self.features, psi, None)
        if calibrate:
            model.threshold = calibrate_threshold(model, df, self.contamination)
        return model

    def grow(self, model: IsolationForestModel, df: DataFrame, more_trees: int) -> IsolationForestModel:
        """Add trees; the result equals fitting all of them at once on ``df``."""
        first = int(model.nodes["tree_id"].max()) + 1 if len(model.nodes) else 0
        nodes, _ = self.fit_nodes(df, first_tree=first, num_trees=more_trees)
        grown = pd.concat([model.nodes, _collect_nodes(nodes)], ignore_index=True)
        return IsolationForestModel(grown, model.feature_names, model.sample_size, model.threshold)


def calibrate_threshold(model: IsolationForestModel, df: DataFrame, contamination: float) -> float:
    """The exact (1 - contamination) quantile of the model's scores on ``df``."""
    from pulsewatch.operators.quantiles import exact_quantile
    from pulsewatch.plans.common import materialize

    spark = df.sparkSession
    scores = materialize(spark, df.select(model.score_column(spark).alias("score")).where("score IS NOT NULL"), "scores")
    return exact_quantile(scores, "score", 1.0 - contamination)

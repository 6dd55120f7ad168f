"""A dense ReLU autoencoder over fixed-length windows, trained on Spark.

Layers are ``(weights, bias)`` pairs with one weight row per output unit;
every layer, the last included, is followed by ReLU:
``out_j = max(0, bias_j + sum_i weights[j][i] * in_i)``.  With
``activation="linear"`` the last layer has none, so that values below zero can
be rebuilt too.

Reconstruction runs in NumPy over Arrow batches, one pass for output and error.

Training is full-batch: each epoch is one Spark job in which every partition
returns its row count, loss sum and gradient sums (NumPy over Arrow
batches); the driver adds these up (weighted by rows, never averaging
per-partition means) and takes one Adam step.  Only the parameters and the
per-partition sums cross to the driver.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.operators.registry import version_info
from pulsewatch.operators.verdicts import verdict
from pulsewatch.sources.tables import read_table

LAYER_SCHEMA = "layer int, weights array<array<double>>, bias array<double>"
ACTIVATIONS = ("relu", "linear")


def _as_layers(layers) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.asarray(w, dtype=np.float64), np.asarray(b, dtype=np.float64)) for w, b in layers]


def forward(x: np.ndarray, layers, activation: str = "relu") -> np.ndarray:
    """The network's output for each row of ``x``.

    Inputs are added in a fixed order, so a row's result never depends on the batch it is in.
    """
    for number, (w, b) in enumerate(_as_layers(layers), 1):
        total = np.zeros((len(x), len(b)))
        for i in range(w.shape[1]):
            total += x[:, i : i + 1] * w[:, i]
        x = total + b if activation == "linear" and number == len(layers) else np.fmax(0.0, total + b)
    return x


def squared_error(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Mean of the squared differences of two tables, row by row."""
    total = np.zeros(len(a))
    for i in range(a.shape[1]):
        total += (a[:, i] - b[:, i]) ** 2
    return total / a.shape[1]


def reconstruct(df: DataFrame, layers, input_col: str = "sequence", output_col: str = "reconstruction",
                error_col: str | None = "error", activation: str = "relu") -> DataFrame:
    """Add the reconstruction (array) and its mean squared error to each row.

    One Arrow-batched NumPy pass gives both.  NULL windows give NULLs.
    """

    @F.pandas_udf("output array<double>, error double")
    def run(windows: pd.Series) -> pd.DataFrame:
        given = windows.notna().to_numpy()
        output, error = np.full(len(windows), None, dtype=object), np.full(len(windows), np.nan)
        if given.any():
            x = np.array([np.asarray(w, dtype=np.float64) for w in windows[given]])
            y = forward(x, layers, activation)
            for i, row in zip(np.flatnonzero(given), y, strict=True):
                output[i] = row
            error[given] = squared_error(x, y)
        return pd.DataFrame({"output": output, "error": pd.Series(error).astype("Float64")})

    layers = _as_layers(layers)
    out = df.withColumn("__run", run(F.col(input_col))).withColumn(output_col, F.col("__run.output"))
    if error_col:
        out = out.withColumn(error_col, F.col("__run.error"))
    return out.drop("__run")


# --------------------------------------------------------------------------- training


def _forward(x: np.ndarray, params):
    acts, pre = [x], []
    a = x
    for w, b in params:
        z = a @ w.T + b
        pre.append(z)
        a = np.maximum(z, 0.0)
        acts.append(a)
    return acts, pre


def gradient_sums(x: np.ndarray, params, activation: str = "relu") -> tuple[float, list[tuple[np.ndarray, np.ndarray]]]:
    """Sum over rows of the squared error, and its gradient for each layer."""
    acts, pre = _forward(x, params)
    linear = activation == "linear"
    diff = (pre[-1] if linear else acts[-1]) - x
    loss = float(np.sum(diff * diff))
    delta = 2.0 * diff if linear else 2.0 * diff * (pre[-1] > 0)
    grads = []
    for li in range(len(params) - 1, -1, -1):
        w, _ = params[li]
        gw = delta.T @ acts[li]
        gb = delta.sum(axis=0)
        grads.append((gw, gb))
        if li > 0:
            delta = (delta @ w) * (pre[li - 1] > 0)
    return loss, grads[::-1]


def _flatten(params) -> np.ndarray:
    return np.concatenate([np.concatenate([w.ravel(), b.ravel()]) for w, b in params])


def _unflatten(vec: np.ndarray, shapes) -> list[tuple[np.ndarray, np.ndarray]]:
    out, k = [], 0
    for (r, c) in shapes:
        w = vec[k:k + r * c].reshape(r, c)
        k += r * c
        b = vec[k:k + r]
        k += r
        out.append((w, b))
    return out


def _epoch_job(windows: DataFrame, params, input_col: str, activation: str) -> tuple[int, float, np.ndarray]:
    shapes = [w.shape for w, _ in params]
    flat = _flatten(params)
    size = len(flat)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = _unflatten(flat, shapes)
        n, loss, grad = 0, 0.0, np.zeros(size)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf[input_col].to_numpy()).astype(np.float64)
            l, g = gradient_sums(x, p, activation)
            n += len(x)
            loss += l
            grad += _flatten(g)
        yield pd.DataFrame({"n": [n], "loss": [loss], "grad": [grad.tolist()]})

    rows = windows.select(input_col).mapInPandas(per_partition, "n bigint, loss double, grad array<double>").collect()
    n = sum(r["n"] for r in rows)
    loss = sum(r["loss"] for r in rows)
    grad = np.sum([np.asarray(r["grad"]) for r in rows if r["n"] > 0], axis=0) if n else np.zeros(size)
    return n, loss, grad


def train(
    windows: DataFrame,
    layers,
    epochs: int = 100,
    lr: float = 1e-3,
    betas: tuple[float, float] = (0.9, 0.999),
    eps: float = 1e-8,
    input_col: str = "sequence",
    log_every: int = 10,
    activation: str = "relu",
) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[tuple[int, float]]]:
    """Full-batch Adam on the mean squared reconstruction error.

    Returns the trained layers and ``(epoch, loss)`` for every ``log_every``-th
    epoch, the loss being the one computed in that epoch before its update.
    ``windows`` should be materialized (it is read once per epoch).
    """
    params = [(w.copy(), b.copy()) for w, b in _as_layers(layers)]
    shapes = [w.shape for w, _ in params]
    width = shapes[0][1]
    theta = _flatten(params)
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    b1, b2 = betas
    history = []
    for epoch in range(1, epochs + 1):
        n, loss_sum, grad_sum = _epoch_job(windows, _unflatten(theta, shapes), input_col, activation)
        if n == 0:
            raise ValueError("no windows to train on")
        scale = 1.0 / (n * width)
        loss = loss_sum * scale
        g = grad_sum * scale
        if epoch % log_every == 0:
            history.append((epoch, loss))
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        bc1 = 1 - b1 ** epoch
        bc2 = 1 - b2 ** epoch
        denom = np.sqrt(v) / np.sqrt(bc2) + eps
        theta = theta - (lr / bc1) * (m / denom)
    return _unflatten(theta, shapes), history


def init_layers(sizes: list[int], seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights and biases uniform within +-1/sqrt(fan_in), seeded."""
    rng = np.random.default_rng(seed)
    out = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / np.sqrt(fan_in)
        out.append((rng.uniform(-bound, bound, (fan_out, fan_in)), rng.uniform(-bound, bound, fan_out)))
    return out


def layers_frame(spark: SparkSession, layers) -> DataFrame:
    rows = [(i + 1, w.tolist(), b.tolist()) for i, (w, b) in enumerate(_as_layers(layers))]
    return spark.createDataFrame(rows, LAYER_SCHEMA)


def layers_from_frame(df: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    rows = sorted(df.select("layer", "weights", "bias").collect(), key=lambda r: r["layer"])
    return _as_layers([(r["weights"], r["bias"]) for r in rows])


class AutoencoderModel:
    """A trained or stored autoencoder with its settings; windows with an error above ``threshold`` are anomalous."""

    feature_names = ["sequence"]

    def __init__(self, layers, threshold: float | None = None, activation: str = "relu"):
        if activation not in ACTIVATIONS:
            raise ValueError(f"activation must be one of {ACTIVATIONS}")
        self.layers, self.activation = _as_layers(layers), activation
        self.threshold = None if threshold is None or np.isnan(threshold) else float(threshold)

    @property
    def window_size(self) -> int:
        return self.layers[0][0].shape[1]

    def score_column(self, spark: SparkSession, features: list[Column] | None = None) -> Column:
        """A column with the reconstruction error of each window; null for null windows."""
        layers, activation = self.layers, self.activation

        @F.pandas_udf("double")
        def error(windows: pd.Series) -> pd.Series:
            out, given = pd.Series(np.nan, windows.index), windows.notna()
            if given.any():
                x = np.array([np.asarray(w, dtype=np.float64) for w in windows[given]])
                out[given] = squared_error(x, forward(x, layers, activation))
            return out.astype("Float64")

        return error(*(features or [F.col("sequence")]))

    def transform(self, df: DataFrame, score_col: str = "error", prediction_col: str = "prediction") -> DataFrame:
        """Add each window's error and ``prediction`` (-1.0 above the threshold, else 1.0)."""
        scored = df.withColumn(score_col, self.score_column(df.sparkSession))
        return scored.withColumn(prediction_col, verdict(F.col(score_col), self.threshold))

    def save(self, spark: SparkSession, path: str) -> None:
        save(spark, self.layers, path, self.window_size, self.threshold, self.activation)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AutoencoderModel:
        layers, meta = load(spark, path)
        return cls(layers, meta.get("threshold"), meta.get("activation", "relu"))


def load_stored_autoencoder(
    spark: SparkSession, root: str, model_name: str, version: int, registry: str | None = None
) -> AutoencoderModel:
    """An autoencoder version from its folder in the registry, or from the ``ae_weights`` table."""
    info = version_info(spark, root, model_name, version, registry)
    if info.get("model_path"):
        return AutoencoderModel.load(spark, info["model_path"])
    stored = read_table(spark, root, "ae_weights").where((F.col("model_name") == model_name) & (F.col("version") == version))
    return AutoencoderModel(layers_from_frame(stored.dropDuplicates(["layer"])), info["threshold"])


def save(
    spark: SparkSession, layers, path: str, window_size: int, threshold: float | None = None, activation: str = "relu"
) -> None:
    """Write ``layers/`` (Parquet) and ``model.json`` with the signature."""
    layers_frame(spark, layers).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "layers"))
    meta = {
        "kind": "autoencoder",
        "window_size": window_size,
        "threshold": threshold,
        "activation": activation,
        "signature": {
            "inputs": {"type": "array<double>", "length": window_size},
            "outputs": {"type": "array<double>", "length": window_size},
        },
    }
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "model.json")
    )


def load(spark: SparkSession, path: str) -> tuple[list[tuple[np.ndarray, np.ndarray]], dict]:
    meta = json.loads("\n".join(r[0] for r in spark.read.text(os.path.join(path, "model.json")).collect()))
    layers = layers_from_frame(spark.read.parquet(os.path.join(path, "layers")))
    n_in = layers[0][0].shape[1]
    if n_in != meta["signature"]["inputs"]["length"]:
        raise ValueError("stored layers do not match the stored signature")
    return layers, meta

import numpy as np

from pulsewatch.operators import autoencoder as ae


def _windows(spark, n=60, seed=3):
    rng = np.random.default_rng(seed)
    x = np.abs(rng.normal(size=(n, 10)))
    return x, spark.createDataFrame([(i, x[i].tolist()) for i in range(n)], "pos bigint, sequence array<double>")


def test_reconstruct_matches_numpy(spark):
    layers = ae.init_layers([10, 5, 2, 5, 10], seed=1)
    x, df = _windows(spark)
    got = {r.pos: r for r in ae.reconstruct(df, layers).collect()}
    acts, _ = ae._forward(x, layers)
    for i in range(len(x)):
        assert np.allclose(got[i].reconstruction, acts[-1][i], atol=1e-12)
        assert abs(got[i].error - np.mean((acts[-1][i] - x[i]) ** 2)) < 1e-12
        assert min(got[i].reconstruction) >= 0


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    x = np.abs(rng.normal(size=(7, 10)))
    layers = ae.init_layers([10, 5, 2, 5, 10], seed=4)
    _, grads = ae.gradient_sums(x, layers)
    theta = ae._flatten(layers)
    g = ae._flatten(grads)
    shapes = [w.shape for w, _ in layers]
    eps = 1e-6
    for k in range(0, len(theta), 7):
        up, down = theta.copy(), theta.copy()
        up[k] += eps
        down[k] -= eps
        num = (ae.gradient_sums(x, ae._unflatten(up, shapes))[0] - ae.gradient_sums(x, ae._unflatten(down, shapes))[0]) / (2 * eps)
        assert abs(num - g[k]) < 1e-5 * max(1.0, abs(num))


def _numpy_adam(x, layers, epochs):
    theta = ae._flatten(layers)
    shapes = [w.shape for w, _ in layers]
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    hist = []
    for t in range(1, epochs + 1):
        loss, grads = ae.gradient_sums(x, ae._unflatten(theta, shapes))
        g = ae._flatten(grads) / x.size
        if t % 10 == 0:
            hist.append((t, loss / x.size))
        m = 0.9 * m + 0.1 * g
        v = 0.999 * v + 0.001 * g * g
        theta = theta - (1e-3 / (1 - 0.9 ** t)) * (m / (np.sqrt(v) / np.sqrt(1 - 0.999 ** t) + 1e-8))
    return ae._unflatten(theta, shapes), hist


def test_distributed_training_matches_single_array_and_partitioning(spark):
    x, df = _windows(spark, 90)
    start = ae.init_layers([10, 5, 2, 5, 10], seed=2)
    ref, ref_hist = _numpy_adam(x, start, 20)
    for parts in (1, 6):
        trained, hist = ae.train(df.repartition(parts), start, epochs=20)
        assert np.allclose(ae._flatten(trained), ae._flatten(ref), atol=1e-10)
        assert [e for e, _ in hist] == [10, 20]
        assert np.allclose([l for _, l in hist], [l for _, l in ref_hist], atol=1e-12)


def test_save_load_roundtrip(spark, tmp_dir):
    layers = ae.init_layers([10, 5, 2, 5, 10], seed=9)
    ae.save(spark, layers, tmp_dir, 10)
    again, meta = ae.load(spark.newSession(), tmp_dir)
    assert meta["window_size"] == 10
    assert all(np.array_equal(a[0], b[0]) and np.array_equal(a[1], b[1]) for a, b in zip(layers, again))

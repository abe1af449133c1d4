import numpy as np
import pyarrow as pa
import pytest

from voltaic.functions import network as nn
from voltaic.operators.model import ROWS_AT_ONCE, _in_slices, argmax_class, load_parameters, parameters_frame


def _naive_conv(x, k, b):
    h, w, _ = x.shape
    p = k.shape[0] // 2
    xp = np.pad(x, ((p, p), (p, p), (0, 0)))
    out = np.zeros((h, w, k.shape[-1]))
    for i in range(h):
        for j in range(w):
            out[i, j] = np.tensordot(xp[i : i + k.shape[0], j : j + k.shape[1], :], k, axes=3) + b
    return out


def test_convolution_matches_loops():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1, 8, 8, 3))
    k = rng.normal(size=(5, 5, 3, 4))
    b = rng.normal(size=4)
    assert np.allclose(nn._conv(x, k, b)[0], _naive_conv(x[0], k, b))


def test_convolution_with_fewer_products_gives_the_same():
    rng = np.random.default_rng(5)
    for kind, error in ((np.float64, 1e-12), (np.float32, 1e-4)):
        for h, w, c, o in ((64, 64, 4, 32), (8, 5, 3, 2)):
            x, kernel = rng.normal(size=(h, w, c)).astype(kind), rng.normal(size=(5, 5, c, o)).astype(kind)
            products = nn._filter_products(kernel)
            # Eight products for four rows of outputs, which take twenty when every tap is multiplied.
            assert products.size * h // 4 * w == kernel.size * h * w * 2 // 5
            found = nn._quick_conv(x, products)
            assert found.dtype == kind and np.allclose(found, nn._conv(x[None], kernel)[0], atol=error)


def test_large_batches_are_scored_in_slices():
    """The tensors in memory at once do not grow with the Arrow batch; invalid rows stay in place."""
    n, seen = 2 * ROWS_AT_ONCE + 5, []
    vectors = [None if i == 40 else np.full(4096, i, np.float32) for i in range(n)]
    column = pa.array(vectors, pa.list_(pa.float32()))

    def network(x):
        seen.append(len(x))
        return x[:, :1, 0, 0]

    out, known = _in_slices([column] * 4, 1, network)
    assert max(seen) <= ROWS_AT_ONCE and sum(seen) == n - 1
    assert [i for i in range(n) if not known[i]] == [40]
    assert all(out[i, 0] == i for i in range(n) if i != 40)


def test_single_precision_keeps_probabilities_and_near_ties():
    """Two classes with all but equal weights are told apart as in double precision."""
    params = {k: v.astype(np.float32) for k, v in nn.initial_parameters(3).items()}
    params["dense3/kernel"][:, 1] = params["dense3/kernel"][:, 4]
    params["dense3/bias"][:] = [-9, 1e-7, -9, -9, 0, -9]
    x = np.random.default_rng(3).random((6, 64, 64, 4))
    exact = nn.predict({k: v.astype(np.float64) for k, v in params.items()}, x)
    found = nn.predict_single(params, x)
    assert np.abs(found - exact).max() < 1e-6
    assert (found.argmax(axis=1) == exact.argmax(axis=1)).all() and (found.argmax(axis=1) == 1).all()


def test_prediction_is_the_same_however_tensors_are_batched():
    params, x = nn.initial_parameters(5), np.random.default_rng(5).random((5, 64, 64, 4))
    whole = nn.forward(params, x)
    for batch in (1, 2, 32):
        assert np.allclose(nn.predict(params, x, batch), whole, atol=1e-12)
    assert nn.predict(params, x[:0]).shape == (0, nn.N_CLASSES)


def test_parameter_count():
    assert nn.N_PARAMETERS == 2_159_072


def test_probabilities_are_a_distribution():
    params = nn.initial_parameters(1)
    p = nn.forward(params, np.random.default_rng(1).random((3, 64, 64, 4)))
    assert p.shape == (3, 6) and np.allclose(p.sum(axis=1), 1) and (p >= 0).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    params = nn.initial_parameters(2)
    x = rng.random((2, 64, 64, 4))
    labels = np.array([1, 4])
    _, grads = nn.loss_and_gradients(params, x, labels)
    eps = 1e-7
    for name, index in [("dense3/kernel", (3, 2)), ("dense1/bias", (5,)), ("conv2/kernel", (2, 1, 3, 7)),
                        ("conv1/kernel", (0, 4, 2, 9)), ("conv1/bias", (11,))]:
        plus = {k: v.copy() for k, v in params.items()}
        minus = {k: v.copy() for k, v in params.items()}
        plus[name][index] += eps
        minus[name][index] -= eps
        numeric = (nn.loss_and_gradients(plus, x, labels)[0] - nn.loss_and_gradients(minus, x, labels)[0]) / (2 * eps)
        assert grads[name][index] == pytest.approx(numeric, rel=1e-4, abs=1e-7)


def test_argmax_takes_first_of_a_tie(spark):
    df = spark.createDataFrame([([0.1, 0.4, 0.4, 0.1],)], "p array<float>")
    assert df.select(argmax_class(df["p"]).alias("c")).first()["c"] == 1


def test_weights_round_trip(spark):
    params = nn.initial_parameters(3)
    back = load_parameters(parameters_frame(spark, params))
    assert all(np.allclose(back[k], params[k].astype(np.float32)) for k in params)


def test_pooling_gradient_goes_to_the_first_of_tied_maxima():
    pre = np.array([[1.0, 0.0], [0.0, 1.0]]).reshape(1, 2, 2, 1)
    assert nn._maxpool_backward(np.full((1, 1, 1, 1), 5.0), pre).ravel().tolist() == [5.0, 0.0, 0.0, 0.0]


def test_training_keeps_single_precision():
    params = {k: v.astype(np.float32) for k, v in nn.initial_parameters(1).items()}
    x = np.random.default_rng(1).random((2, 64, 64, 4))
    _, grads = nn.loss_and_gradients(params, x, np.array([1, 4]))
    adam = nn.Adam()
    moved = adam.step(params, {k: g.astype(np.float64) for k, g in grads.items()})
    kept = [*grads.values(), *moved.values(), *adam.m.values(), *adam.v.values()]
    assert {a.dtype for a in kept} == {np.dtype(np.float32)}

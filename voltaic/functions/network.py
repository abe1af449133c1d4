"""The six-class convolutional network, evaluated with NumPy on batches of tensors.

Layers (stride 1, cross-correlation, zero "same" padding, channels last):

    conv 5x5, 4 -> 32, ReLU, 2x2 max pool      64x64x4  -> 32x32x32
    conv 5x5, 32 -> 64, ReLU, 2x2 max pool     32x32x32 -> 16x16x64
    flatten (channels last)                    16,384
    dense 128 ReLU, dense 54 ReLU, dense 6 softmax

Parameters are a dict of name -> array: `conv1/kernel` (5, 5, 4, 32), `conv1/bias` (32),
`conv2/kernel` (5, 5, 32, 64), `conv2/bias`, `dense1/kernel` (16384, 128), `dense1/bias`,
`dense2/kernel` (128, 54), `dense2/bias`, `dense3/kernel` (54, 6), `dense3/bias`.
"""

from __future__ import annotations

import functools

import numpy as np

# Layer name -> shape of its kernel; biases have the kernel's last dimension.
LAYER_SHAPES = {
    "conv1": (5, 5, 4, 32),
    "conv2": (5, 5, 32, 64),
    "dense1": (16384, 128),
    "dense2": (128, 54),
    "dense3": (54, 6),
}
PARAMETER_NAMES = tuple(f"{layer}/{part}" for layer in LAYER_SHAPES for part in ("kernel", "bias"))
N_PARAMETERS = sum(int(np.prod(s)) + s[-1] for s in LAYER_SHAPES.values())
INPUT_SHAPE = (64, 64, 4)
N_CLASSES = 6


def parameter_shape(name: str) -> tuple[int, ...]:
    layer, part = name.split("/")
    shape = LAYER_SHAPES[layer]
    return shape if part == "kernel" else (shape[-1],)


def _patches(x: np.ndarray, k: int = 5) -> np.ndarray:
    """(B, H, W, C) -> (B * H * W, k * k * C) patches for a same-padded k x k convolution."""
    b, h, w, c = x.shape
    p = k // 2
    padded = np.pad(x, ((0, 0), (p, p), (p, p), (0, 0)))
    win = np.lib.stride_tricks.sliding_window_view(padded, (k, k), axis=(1, 2))
    return win.transpose(0, 1, 2, 4, 5, 3).reshape(b * h * w, k * k * c)


def _conv(x, kernel, bias=None):
    """Same-padded convolution, plus `bias` if given.

    Neighbouring columns are copied together once, and each kernel row multiplies its own slice of them,
    which moves a fifth of the data of whole patches. With few channels the slices are joined first, as
    short products are slow.
    """
    b, h, w, c = x.shape
    k, _, _, o = kernel.shape
    p = k // 2
    padded = np.pad(x, ((0, 0), (p, p), (p, p), (0, 0)))
    # The k columns from a position on lie next to each other, channels included.
    rows = np.ascontiguousarray(np.lib.stride_tricks.as_strided(padded, (b, h + 2 * p, w, k * c), padded.strides))
    slices = [rows[:, i : i + h].reshape(b, h * w, k * c) for i in range(k)]
    if c < 16:
        slices, kernel = [np.concatenate(slices, axis=-1)], kernel[None]
    out = slices[0] @ kernel[0].reshape(-1, o)
    for part, row in zip(slices[1:], kernel[1:]):
        out += part @ row.reshape(-1, o)
    return (out if bias is None else out + bias).reshape(b, h, w, o)


@functools.lru_cache(maxsize=None)
def _short_filter(outputs: int = 4, taps: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrices a, g and b: `a @ ((g @ filter) * (b @ values))` gives neighbouring outputs of a short filter.

    Eight products then do for four outputs of five taps, not twenty (Toom-Cook). The filter and the values
    are taken as polynomials at small points, the last of them infinity.
    """
    points = [0, 1, -1, 2, -2, 0.5, -0.5][: outputs + taps - 2]

    def powers(n: int) -> np.ndarray:
        return np.vstack([np.vander(points, n, increasing=True), np.eye(n)[-1:]])

    b = np.linalg.inv(powers(outputs + taps - 1)).T
    # Powers of two keep both sides of the products near 1, so that single precision loses little.
    size = 2.0 ** np.round(np.log2(np.abs(b).max(axis=1, keepdims=True)))
    return powers(outputs).T, powers(taps) * size, b / size


def _filter_products(kernel: np.ndarray) -> np.ndarray:
    """A convolution kernel (k, k, C, O) as `_quick_conv` takes it."""
    _, g, _ = _short_filter()
    return np.tensordot(g, kernel, 1).reshape(len(g), -1, kernel.shape[-1]).astype(kernel.dtype)


def _quick_conv(x: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Same-padded convolution of one tensor (H, W, C), H a multiple of 4, with 2/5 of the products of `_conv`."""
    a, _, b = (m.astype(x.dtype) for m in _short_filter())
    h, w, c = x.shape
    outputs, n = a.shape
    k, o = n - outputs + 1, products.shape[-1]
    padded = np.pad(x, ((k // 2, k // 2), (k // 2, k // 2), (0, 0)))
    row, _, cell = padded.strides
    view = np.lib.stride_tricks.as_strided
    # Each block of rows overlaps the next one by k - 1 rows.
    blocks = b @ view(padded, (h // outputs, n, padded.shape[1] * c), (outputs * row, row, cell))
    # The k columns from a position on lie next to each other, channels included.
    columns = np.ascontiguousarray(view(blocks, (n, h // outputs, w, k * c), (row, n * row, c * cell, cell)))
    out = columns.reshape(n, -1, k * c) @ products
    return (a @ out.reshape(n, h // outputs, w * o).transpose(1, 0, 2)).reshape(h, w, o)


def _maxpool(x):
    across = np.maximum(x[:, :, ::2], x[:, :, 1::2])
    return np.maximum(across[:, ::2], across[:, 1::2])


def softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _convolved(params: dict, x: np.ndarray):
    """Both convolutions before bias and ReLU, each followed by its pooled activations."""
    c1 = _conv(x, params["conv1/kernel"])
    # Bias and ReLU keep the order of values, so they may follow the pooling, on a quarter of the cells.
    p1 = np.maximum(_maxpool(c1) + params["conv1/bias"], 0)
    c2 = _conv(p1, params["conv2/kernel"])
    return c1, p1, c2, np.maximum(_maxpool(c2) + params["conv2/bias"], 0)


def _dense(params: dict, f: np.ndarray):
    """Activations of the first two dense layers and the class probabilities."""
    d1 = np.maximum(f @ params["dense1/kernel"] + params["dense1/bias"], 0)
    d2 = np.maximum(d1 @ params["dense2/kernel"] + params["dense2/bias"], 0)
    return d1, d2, softmax(d2 @ params["dense3/kernel"] + params["dense3/bias"])


def forward(params: dict, x: np.ndarray, keep: bool = False):
    """Class probabilities (B, 6) for tensors x (B, 64, 64, 4); with keep, also activations.

    Computed in the precision of the parameters.
    """
    x = np.asarray(x, dtype=params["conv1/kernel"].dtype)
    c1, p1, c2, p2 = _convolved(params, x)
    f = p2.reshape(x.shape[0], -1)
    d1, d2, probs = _dense(params, f)
    if keep:
        a1, a2 = (np.maximum(c + params[f"{n}/bias"], 0) for c, n in ((c1, "conv1"), (c2, "conv2")))
        return probs, (x, a1, p1, a2, p2, f, d1, d2)
    return probs


def predict(params: dict, x: np.ndarray, batch: int = 32) -> np.ndarray:
    """Probabilities for any number of tensors, evaluated `batch` at a time.

    Tensors are convolved one by one, while their values are in the processor's cache. The dense layers
    take a batch at once, as reading their 8 MB of weights costs more than a row's products.
    """
    out = [np.zeros((0, N_CLASSES), dtype=params["conv1/kernel"].dtype)]
    out += [_dense(params, features)[-1] for features in _image_features(params, x, batch)]
    return np.concatenate(out)


def _image_features(params: dict, x: np.ndarray, batch: int):
    """What the dense layers receive, (B, 16384), for `batch` tensors at a time."""
    kind = params["conv1/kernel"].dtype
    layers = [(_filter_products(params[f"{n}/kernel"]), params[f"{n}/bias"]) for n in ("conv1", "conv2")]
    for start in range(0, x.shape[0], batch):
        part = x[start : start + batch]
        features = np.empty((len(part), LAYER_SHAPES["dense1"][0]), dtype=kind)
        for i, image in enumerate(part):
            image = image.astype(kind, copy=False)
            for products, bias in layers:
                image = np.maximum(_maxpool(_quick_conv(image, products)[None])[0] + bias, 0)
            features[i] = image.ravel()
        yield features


def predict_single(params: dict, x: np.ndarray, near: float = 1e-5) -> np.ndarray:
    """`predict` in single precision, at half the cost and with errors below 1e-6.

    Where the two highest probabilities are closer than `near`, double precision decides.
    """
    out = predict({k: v.astype(np.float32, copy=False) for k, v in params.items()}, x).astype(np.float64)
    top = np.sort(out, axis=1)[:, -2:]
    close = top[:, 1] - top[:, 0] < near
    if close.any():
        out[close] = predict({k: v.astype(np.float64) for k, v in params.items()}, x[close])
    return out


def last_hidden(params: dict, x: np.ndarray, batch: int = 32) -> np.ndarray:
    """What the last dense layer receives, (B, 54), evaluated `batch` tensors at a time."""
    out = [_dense(params, features)[1] for features in _image_features(params, x, batch)]
    return np.concatenate(out) if out else np.zeros((0, LAYER_SHAPES["dense3"][0]))


def _maxpool_backward(grad, pre):
    b, h, w, c = pre.shape
    # Each pooled gradient goes to the first maximum of its 2x2 block only.
    cells = pre.reshape(b, h // 2, 2, w // 2, 2, c).transpose(0, 1, 3, 5, 2, 4).reshape(b, h // 2, w // 2, c, 4)
    routed = (np.arange(4) == cells.argmax(axis=-1)[..., None]) * grad.reshape(b, h // 2, w // 2, c, 1)
    return routed.reshape(b, h // 2, w // 2, c, 2, 2).transpose(0, 1, 4, 2, 5, 3).reshape(pre.shape)


def _kernel_gradients(grad_out, x, k: int = 5):
    """Gradients of a same-padded k x k convolution w.r.t. its kernel and bias, one kernel row at a time."""
    b, h, w, c = x.shape
    p, o = k // 2, grad_out.shape[-1]
    padded = np.pad(x, ((0, 0), (p, p), (p, p), (0, 0)))
    rows = np.ascontiguousarray(np.lib.stride_tricks.as_strided(padded, (b, h + 2 * p, w, k * c), padded.strides))
    g = grad_out.reshape(-1, o)
    kernel = [(rows[:, i : i + h].reshape(-1, k * c).T @ g).reshape(k, c, o) for i in range(k)]
    return np.stack(kernel), g.sum(axis=0)


def _input_gradient(grad_out, kernel):
    """Gradient of a same-padded convolution w.r.t. its input: a convolution with the kernel turned round."""
    return _conv(grad_out, np.ascontiguousarray(kernel[::-1, ::-1].transpose(0, 1, 3, 2)))


def loss_and_gradients(params: dict, x: np.ndarray, labels: np.ndarray):
    """Summed cross-entropy over the batch and the gradients of that sum."""
    probs, (x0, a1, p1, a2, p2, f, d1, d2) = forward(params, x, keep=True)
    n = x0.shape[0]
    idx = np.arange(n)
    loss = float(-np.log(np.clip(probs[idx, labels], 1e-7, 1.0)).sum())
    g = probs.copy()
    g[idx, labels] -= 1.0
    grads = {"dense3/kernel": d2.T @ g, "dense3/bias": g.sum(0)}
    g = (g @ params["dense3/kernel"].T) * (d2 > 0)
    grads["dense2/kernel"], grads["dense2/bias"] = d1.T @ g, g.sum(0)
    g = (g @ params["dense2/kernel"].T) * (d1 > 0)
    grads["dense1/kernel"], grads["dense1/bias"] = f.T @ g, g.sum(0)
    g = (g @ params["dense1/kernel"].T).reshape(p2.shape)
    g = _maxpool_backward(g, a2) * (a2 > 0)
    grads["conv2/kernel"], grads["conv2/bias"] = _kernel_gradients(g, p1)
    g = _maxpool_backward(_input_gradient(g, params["conv2/kernel"]), a1) * (a1 > 0)
    grads["conv1/kernel"], grads["conv1/bias"] = _kernel_gradients(g, x0)
    return loss, grads


# Standard deviation of a unit normal truncated to [-2, 2]; dividing by it keeps the variance.
_TRUNCATED_STD = 0.87962566103423978


def _he_normal(rng, shape, fan_in):
    """Normal with variance 2 / fan_in, truncated at two standard deviations (redrawn)."""
    std = np.sqrt(2.0 / fan_in) / _TRUNCATED_STD
    w = rng.normal(0.0, std, shape)
    outside = np.abs(w) > 2 * std
    while outside.any():
        w[outside] = rng.normal(0.0, std, int(outside.sum()))
        outside = np.abs(w) > 2 * std
    return w


def initial_parameters(seed: int = 0) -> dict:
    """Glorot-uniform first conv and last dense kernels, He-normal other kernels, zero biases."""
    rng = np.random.default_rng(seed)
    params = {}
    for layer, shape in LAYER_SHAPES.items():
        fan_in = int(np.prod(shape[:-1]))
        fan_out = shape[-1] * (int(np.prod(shape[:-2])) if len(shape) == 4 else 1)
        if layer in ("conv1", "dense3"):
            limit = np.sqrt(6.0 / (fan_in + fan_out))
            params[f"{layer}/kernel"] = rng.uniform(-limit, limit, shape)
        else:
            params[f"{layer}/kernel"] = _he_normal(rng, shape, fan_in)
        params[f"{layer}/bias"] = np.zeros(shape[-1])
    return params


class Adam:
    """Adam with the usual defaults (rate 0.001, betas 0.9 and 0.999, epsilon 1e-7).

    Its state and the new parameters have the precision of the given ones.
    """

    def __init__(self, rate=0.001, beta1=0.9, beta2=0.999, epsilon=1e-7):
        self.rate, self.beta1, self.beta2, self.epsilon = rate, beta1, beta2, epsilon
        self.t = 0
        self.m: dict = {}
        self.v: dict = {}

    def step(self, params: dict, grads: dict) -> dict:
        self.t += 1
        out = {}
        for name, g in grads.items():
            m = self.m.get(name, 0.0) * self.beta1 + (1 - self.beta1) * g
            v = self.v.get(name, 0.0) * self.beta2 + (1 - self.beta2) * g * g
            kind = params[name].dtype
            self.m[name], self.v[name] = m.astype(kind, copy=False), v.astype(kind, copy=False)
            m_hat = m / (1 - self.beta1**self.t)
            v_hat = v / (1 - self.beta2**self.t)
            out[name] = (params[name] - self.rate * m_hat / (np.sqrt(v_hat) + self.epsilon)).astype(kind, copy=False)
        return out

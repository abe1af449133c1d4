"""Continuous wavelet transform (CWT) by filter taps, evaluated with FFTs inside Spark tasks.

For a wavelet psi sampled on a grid of `GRID_POINTS` points over its support [-w/2, w/2]
(w = 16 for Morlet and Mexican hat, 10 for the first Gaussian derivative):

    t_i     = -w/2 + w i / (GRID_POINTS - 1)
    I[j]    = (w / (GRID_POINTS - 1)) * sum(psi(t_i), i <= j)          (integrated wavelet)
    g_a[k]  = I[floor((GRID_POINTS - 1) k / (w a))]   for k = 0..w a, else 0
    h_a[d]  = sqrt(a) * (g_a[w a/2 + d + 1] - g_a[w a/2 + d])   for d = -w a/2 - 1 .. w a/2
    W[a, b] = sum over m of x[m] * h_a[m - b]                       (zero outside the series)

This is the convolve-with-the-integrated-wavelet-then-difference form of the CWT. A series of
N samples gives one real coefficient per scale and sample. The taps of scale a span
w a + 2 samples, so an output position depends only on inputs within `halo(scales)` of it;
that is what lets a very long series be cut into chunks that are transformed independently.
"""

from __future__ import annotations

import functools

import numpy as np

GRID_POINTS = 1024


def _morlet(t):
    return np.exp(-(t**2) / 2) * np.cos(5 * t)


def _mexican_hat(t):
    return 2 / (np.sqrt(3) * np.pi**0.25) * (1 - t**2) * np.exp(-(t**2) / 2)


def _gaussian1(t):
    return -2 * t * np.exp(-(t**2)) / (np.pi / 2) ** 0.25


# Wavelet name -> (psi, support width w).
WAVELETS = {
    "morl": (_morlet, 16),
    "mexh": (_mexican_hat, 16),
    "gaus1": (_gaussian1, 10),
}

DEFAULT_SCALES = tuple(range(1, 65))


@functools.lru_cache(maxsize=None)
def integrated_wavelet(name: str, points: int = GRID_POINTS) -> np.ndarray:
    psi, width = WAVELETS[name]
    t = -width / 2 + width * np.arange(points) / (points - 1)
    return np.cumsum(psi(t)) * (width / (points - 1))


@functools.lru_cache(maxsize=None)
def filter_taps(name: str, scale: int, points: int = GRID_POINTS) -> np.ndarray:
    """h_a[d] for d = -half-1 .. half, where half = w a / 2; index d + half + 1."""
    _, width = WAVELETS[name]
    integrated = integrated_wavelet(name, points)
    span = width * scale
    k = np.arange(span + 1)
    g = integrated[((points - 1) * k) // span]
    padded = np.concatenate([[0.0], g, [0.0]])
    return np.sqrt(scale) * np.diff(padded)


def half_width(name: str, scale: int) -> int:
    return WAVELETS[name][1] * scale // 2


def halo(name: str, scales) -> int:
    """Samples on each side that any output position of these scales depends on."""
    return max(half_width(name, a) for a in scales) + 1


def cwt_direct(x: np.ndarray, name: str = "morl", scales=DEFAULT_SCALES) -> np.ndarray:
    """W[a, b] evaluated by its defining sum (slow; used to check the FFT path)."""
    x = np.asarray(x, dtype=np.float64)
    n = x.shape[0]
    out = np.zeros((len(scales), n))
    for si, a in enumerate(scales):
        h = filter_taps(name, a)
        half = half_width(name, a)
        for b in range(n):
            for m in range(n):
                d = m - b
                if -half - 1 <= d <= half:
                    out[si, b] += x[m] * h[d + half + 1]
    return out


def _fft_size(n: int, reach: int) -> int:
    """A fast transform length in which no tap carries a sample of a series of `n` round to another one.

    A tap joins two samples of the series, so those longer than the series never count.
    """
    least, size = n + min(n, reach) + 1, 8
    while size < least:
        size *= 2
    return next(s for s in (size * 5 // 8, size * 3 // 4, size) if s >= least and s % 2 == 0)


@functools.lru_cache(maxsize=64)
def _filter_spectra(name: str, scales: tuple, nfft: int) -> np.ndarray:
    """rfft of each scale's taps, placed so that circular convolution yields W[a, b] at b.

    Taps of half the length or more are left out: `_fft_size` gives a length where they reach no sample.
    """
    spectra = np.empty((len(scales), nfft // 2 + 1), dtype=np.complex128)
    for si, a in enumerate(scales):
        h = filter_taps(name, a)
        half = half_width(name, a)
        j = np.arange(-half, half + 2)
        j = j[np.abs(j) < nfft / 2]
        f = np.zeros(nfft)
        f[j % nfft] = h[half + 1 - j]
        spectra[si] = np.fft.rfft(f)
    return spectra


def cwt(x: np.ndarray, name: str = "morl", scales=DEFAULT_SCALES) -> np.ndarray:
    """W[a, b] for every scale (rows) and sample (columns), by FFT correlation.

    `x` may also be a stack of series of equal length (..., N); the result is (..., scales, N).
    """
    x = np.asarray(x, dtype=np.float64)
    n = x.shape[-1]
    scales = tuple(int(a) for a in scales)
    if n == 0:
        return np.zeros(x.shape[:-1] + (len(scales), 0))
    nfft = _fft_size(n, halo(name, scales))
    spectrum = np.fft.rfft(x, nfft)
    out = np.fft.irfft(_filter_spectra(name, scales, nfft) * spectrum[..., None, :], nfft)
    return out[..., :n]


def cwt_blocks(x: np.ndarray, name: str = "morl", scales=DEFAULT_SCALES, block: int = 8):
    """Yield (scales, coefficients) of one series for `block` scales at a time, from one transform of the series.

    Memory follows the series and the block, not the number of scales.
    """
    x = np.asarray(x, dtype=np.float64)
    scales = tuple(int(a) for a in scales)
    nfft = _fft_size(len(x), halo(name, scales))
    spectrum = np.fft.rfft(x, nfft)
    # Filters of long series are large and rarely used again.
    filters = _filter_spectra if nfft <= 1 << 14 else _filter_spectra.__wrapped__
    for i in range(0, len(scales), block):
        part = scales[i : i + block]
        yield part, np.fft.irfft(filters(name, part, nfft) * spectrum, nfft)[:, : len(x)]


def bin_edges(n: int, width: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Pooling bins over n positions: bin i covers [lo_i, hi_i).

    lo_i = floor(i n / width), hi_i = max(lo_i + 1, floor((i + 1) n / width)); with fewer
    positions than bins, positions repeat across bins.
    """
    i = np.arange(width)
    lo = (i * n) // width
    hi = np.maximum(lo + 1, ((i + 1) * n) // width)
    return lo, hi


def pool(coefficients: np.ndarray, width: int = 64, mode: str = "mean_abs") -> np.ndarray:
    """Pool a (scales, N) scalogram over time to (scales, width)."""
    n = coefficients.shape[1]
    return pool_partial(coefficients, 0, n, width, mode)


def pool_partial(core: np.ndarray, start: int, n: int, width: int = 64, mode: str = "mean_abs") -> np.ndarray:
    """Contribution of positions [start, start + core.shape[1]) to the pooled (scales, width) image.

    Summing the contributions of chunks that tile [0, n) gives the pooled image of the
    whole series, since every bin is a mean over a fixed set of positions.
    """
    values = np.abs(core) if mode == "mean_abs" else core
    length = core.shape[-1]
    lo, hi = bin_edges(n, width)
    if start == 0 and length == n and n >= width:
        # Whole series with at least one position per bin: the bins tile [0, n) in order.
        return np.add.reduceat(values, lo, axis=-1) / (hi - lo)
    if start == 0 and length == n:
        # Whole series with fewer positions than bins: each bin is one position.
        return values[..., lo]
    a = np.clip(lo - start, 0, length)
    b = np.clip(hi - start, 0, length)
    out = np.zeros(core.shape[:-1] + (width,))
    for i in range(width):
        if b[i] > a[i]:
            out[..., i] = values[..., a[i] : b[i]].sum(axis=-1) / (hi[i] - lo[i])
    return out

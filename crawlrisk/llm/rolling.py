"""Rabin-Karp hashes of all sliding windows of a sequence, computed in time independent of the window width."""

import numpy as np

# Any odd number with well-mixed bits will do; this is 2^64 divided by the golden ratio.
_BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """Computes the polynomial hash, modulo 2^64, of each window of `width` consecutive values.

    The usual rolling update is sequential. This vectorized equivalent takes differences of the prefix sums of
    `value * base^position` and normalizes them to position 0 with powers of the base's modular inverse.
    """

    def __init__(self, width: int):
        self.width = width
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        n_windows = len(values) - self.width + 1
        if n_windows <= 0:
            return np.empty(0, np.uint64)
        if len(self._powers) < len(values):
            self._extend(len(values) * 5 // 4)
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        hashes = prefix_sums[self.width :] - prefix_sums[:n_windows]
        hashes *= self._inverse_powers[:n_windows]
        return hashes

    def _extend(self, length: int) -> None:
        self._powers = np.cumprod(np.full(length, _BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(length, pow(_BASE, -1, 1 << 64), np.uint64)
        ) * np.uint64(_BASE)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixing function."""
    bits = values.astype(np.uint64) + np.uint64(_BASE)
    bits = (bits ^ bits >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> np.uint64(31)

"""Polynomial rolling hashes for any range of a sequence, in constant time after one preprocessing pass."""

from functools import lru_cache

import numpy as np

HASH_BASE = 0xD6E8FEB86659FD93

_BLOCK_SIZE = 1 << 19


def _compute_powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` powers of an odd base and of its inverse, modulo 2 ** 64."""
    return tuple(
        np.cumprod(np.full(count, factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )


@lru_cache(maxsize=2)
def _get_block_powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers for one block. Only these are cached, so long texts do not pin worker memory."""
    return _compute_powers(base, _BLOCK_SIZE + 1)


class PrefixHashes:
    """Position-independent range hashes. Collisions are possible, so callers must verify matches."""

    def __init__(self, values: np.ndarray, base: int = HASH_BASE):
        powers, self._inverses = (
            _get_block_powers(base)
            if len(values) <= _BLOCK_SIZE
            else _compute_powers(base, len(values) + 1)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` values."""
        differences = self._sums[length:] - self._sums[:-length]
        return differences * self._inverses[: len(differences)]


def hash_ranges(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash contiguous ranges like ``PrefixHashes``, using memory only for the offsets and one block of values."""
    powers, inverse_powers = _get_block_powers(HASH_BASE)
    sums, inverses = np.empty((2, len(offsets)), np.uint64)
    prefix_sums = np.zeros(1, np.uint64)
    for start in range(0, len(values) + 1, _BLOCK_SIZE):
        block = values[start : start + _BLOCK_SIZE]
        scale = pow(HASH_BASE, start, 2**64)
        prefix_sums = np.cumsum(
            np.concatenate(
                [prefix_sums[-1:], block * powers[: len(block)] * np.uint64(scale)]
            )
        )
        in_block = slice(*np.searchsorted(offsets, [start, start + _BLOCK_SIZE]))
        sums[in_block] = prefix_sums[offsets[in_block] - start]
        inverses[in_block] = inverse_powers[offsets[in_block] - start] * np.uint64(
            pow(scale, -1, 2**64)
        )
    return np.diff(sums) * inverses[:-1]

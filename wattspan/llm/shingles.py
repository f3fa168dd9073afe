"""Words and word windows as arrays of 64-bit hashes, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

# The odd multiplier of the SplitMix64 finaliser.
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def split_lowercase_words(text: bytes) -> list[bytes]:
    """On bytes, only A-Z are lowered and only ASCII white space separates."""
    return text.lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def extend_hashes(prefixes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The hash of each sequence once one more value is appended to it."""
    mixed = prefixes * _MULTIPLIER
    mixed += values
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows]
    for offset in range(1, width):
        windows = extend_hashes(windows, hashes[offset : offset + n_windows])
    return windows


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes, and the place of each given one among them.

    Sorting values is several times faster than sorting places by value. So places ride along in
    the lowest bits, and a second sort mends the rare hashes that differ only there.
    """
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = np.sort(hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64))
    order = (tagged & low_bits).view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
        ordered = hashes[order]
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = ordered[1:] != ordered[:-1]
    places = np.empty(len(hashes), np.int32)
    places[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return ordered[is_new], places


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, one after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )

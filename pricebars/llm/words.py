"""Hashing the words of many texts at once with numpy, for the operators that work on words or word shingles.

A word is a run of UTF-8 bytes without ASCII white space; A-Z count as a-z. Words and shingles are
64-bit hashes: among ten billion different ones about three pairs are expected to share a value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed in one go; a longer single text is hashed alone.
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 2000
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_SHINGLE = np.uint64(0xD6E8FEB86659FD93)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers["up"]) < size:
        size = max(size, SLICE_BYTES + 1024)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Cut a text column into runs of up to SLICE_TEXTS whole texts of about ``limit`` bytes; null counts as empty."""
    taken: list[bytes] = []
    size = 0
    for text in column.cast(pa.large_binary()):
        value = text.as_py() or b""
        if taken and (size + len(value) > limit or len(taken) == SLICE_TEXTS):
            yield taken
            taken, size = [], 0
        taken.append(value)
        size += len(value)
    if taken:
        yield taken


def hash_words(texts: list[bytes], ignore: bytes = b"", stem: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of every text.

    Returns the hashes of all words in order, the bounds of each text's words in them (one more than
    there are texts), and the last two bytes of each word. Bytes in ``ignore`` are left out first. With
    ``stem`` only that many first bytes of each word are hashed.
    """
    if ignore:
        texts = [text.translate(None, ignore) for text in texts]
    joined = b" ".join(texts).lower()
    raw = np.frombuffer(joined, np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    np.logical_not(_SPACE[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if stem:
        ends = np.minimum(ends, starts + stem)
    up, down = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    places = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(text) + 1 for text in texts], out=places[1:])
    last = raw[ends - 1].astype(np.uint16)
    last = last * np.uint16(256) + np.where(ends - starts > 1, raw[np.maximum(ends - 2, 0)], 0).astype(np.uint16)
    return hashes, np.searchsorted(starts, places), last


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and their bounds by text.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    n, counts = len(hashes), np.diff(bounds)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    factors = np.cumprod(np.full(width, _SHINGLE), dtype=np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += padded[k : k + n] * factors[k]
    keep = np.arange(n) + width <= np.repeat(bounds[1:], counts)
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        start, end = bounds[i], bounds[i + 1]
        total[start] = (hashes[start:end] * factors[: end - start]).sum(dtype=np.uint64)
        keep[start] = True
    kept = np.zeros(len(bounds), np.int64)
    np.cumsum(np.where(counts > 0, np.maximum(counts - width + 1, 1), 0), out=kept[1:])
    return mixed(total[keep]), kept


def sequence_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each text's whole sequence of words; 0 for a text without words."""
    counts = np.diff(bounds)
    place = (np.arange(len(hashes)) - np.repeat(bounds[:-1], counts)).astype(np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mixed(hashes + (place + np.uint64(1)) * _SHINGLE), out=sums[1:])
    return np.where(counts > 0, mixed(sums[bounds[1:]] - sums[bounds[:-1]]), np.uint64(0))


class HashTable:
    """Finds 64-bit hashes in a fixed sorted list of them; a bit table rules most misses out first."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.bits = np.zeros(1 << 20, bool)
        self.bits[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``hashes`` that hold a key, and the number of each one's key."""
        maybe = np.flatnonzero(self.bits[(hashes >> np.uint64(44)).astype(np.int64)])
        if not len(maybe):
            return maybe, maybe
        at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
        hit = self.keys[at] == hashes[maybe]
        return maybe[hit], at[hit]

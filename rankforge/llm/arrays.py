"""Vectorised text helpers that run inside Arrow tasks.

Texts of an Arrow batch are looked at as one flat byte array, so words, lines
and their hashes are found with a handful of NumPy passes instead of a Python
loop per word. A batch is worked through in slices of about a megabyte, which
keeps memory proportional to the slice (or to the longest single text).

Spans are hashed with a polynomial over 64 bits: the hash of any span comes
from two entries of a running sum, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


class Texts:
    """UTF-8 bytes of several texts, one after the other; NULL is empty."""

    def __init__(self, texts: pa.Array):
        flat = pc.fill_null(texts, "").cast(pa.large_binary())
        bounds = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset: flat.offset + len(flat) + 1]
        data = flat.buffers()[2]
        all_bytes = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = all_bytes[bounds[0]: bounds[-1]]
        self.bounds = bounds - bounds[0]
        self.count = len(flat)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of True in a per-byte mask; no run crosses texts."""
        cuts = self.bounds[self.bounds < len(inside)]
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        before[cuts] = False
        after[:-1] = inside[1:]
        after[cuts[cuts > 0] - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def sliced(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(texts):
        passed = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, passed + limit, side="right")))
        yield texts.slice(start, end - start)
        start = end


def powers(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span; equal spans have equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """:func:`span_hashes` over bytes."""
    return span_hashes(_BYTE_VALUES[data], starts, ends)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it is not its first occurrence."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:]] = same
    later[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def covered(starts: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` positions lie in a window of ``length`` from one of ``starts``."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, count), -1)
    return np.cumsum(steps[:-1]) > 0

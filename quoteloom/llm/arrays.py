"""Utilities for converting between Arrow batches and flat NumPy arrays within a task."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Sized so that a text block and its derived arrays fit in one core's CPU cache.
BLOCK_BYTES = 1 << 18

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, sizes)], sizes_to_bounds(sizes)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.bounds)
        )

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        totals = np.zeros(len(self), dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each ``(start, size)`` pair."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def matrix_to_ragged(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy byte view of a string or binary array. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return consecutive row slices of about ``block_bytes`` bytes, without splitting any text."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_bounds(utf8_bytes(texts).bounds[:-1] // block_bytes).tolist()
        )
    ]


def _release_free_memory() -> None:
    """Release unused memory so that reused workers don't retain earlier tasks' peak allocations."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def iter_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    _release_free_memory()
    for batch in batches:
        for rows in block_slices(batch["text"], block_bytes):
            yield batch[rows]


def iter_group_aligned_batches(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so no group is split, yielding ``(batch, group bounds)``."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        if len(batch):
            bounds = run_bounds(batch[key].to_numpy())[:-1]
            remainder = batch[bounds[-1] :]
            if bounds[-1]:
                yield batch[: bounds[-1]], bounds
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def iter_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    for batch, bounds in iter_group_aligned_batches(batches, key):
        for start, end in pairwise(bounds.tolist()):
            yield batch[start:end]

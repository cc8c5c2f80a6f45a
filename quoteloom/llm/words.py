"""Vectorized tokenization and 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quoteloom.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    utf8_bytes,
)

_SPACE = ord(" ")
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


NON_SPACE = _build_translation_table(string.whitespace.encode())
ALPHANUMERIC = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
PUNCTUATION = _build_translation_table(
    bytes(set(range(256)) - set(string.punctuation.encode()))
)


def locate_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[bytes, RaggedArray, np.ndarray]:
    """Return a buffer of the translated texts, each text's word offsets, and the word sizes."""
    encoded = utf8_bytes(texts)
    buffer = b" ".join([b"", *map(memoryview, encoded), b" " * 8]).translate(
        translation_table
    )
    in_word = np.frombuffer(buffer, np.uint8) != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[0::2] + 1
    bounds = np.searchsorted(starts, encoded.bounds + np.arange(len(encoded.bounds)))
    return buffer, RaggedArray(starts, bounds), edges[1::2] - edges[0::2]


def leading_bytes(buffer: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Read up to the first eight bytes of each span as a little-endian integer.

    The buffer must end with eight bytes of padding.
    """
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def hash_spans(buffer: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash variable-length spans of a buffer in eight-byte chunks."""
    hashes = mix64(leading_bytes(buffer, starts, sizes)) + sizes.astype(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    extra_chunk_counts = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunk_counts)
    offsets = 8 * concat_ranges(np.ones_like(extra_chunk_counts), extra_chunk_counts)
    chunks = leading_bytes(
        buffer, starts[span_ids] + offsets, sizes[span_ids] - offsets
    )
    chunks = mix64(mix64(chunks) + offsets.astype(np.uint64) * _GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(
        chunks, sizes_to_bounds(extra_chunk_counts)[:-1]
    )
    return hashes


def word_hashes(texts: pa.Array, translation_table: bytes = NON_SPACE) -> RaggedArray:
    """Hash the words of each text. By default, split on ASCII whitespace and lowercase A-Z."""
    buffer, starts, sizes = locate_words(texts, translation_table)
    return RaggedArray(hash_spans(buffer, starts.values, sizes), starts.bounds)


def plain_word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash each text's words after Unicode lowercasing, splitting on non-alphanumeric ASCII."""
    return word_hashes(pc.utf8_lower(texts), ALPHANUMERIC)


def window_hashes(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at the ascending ``offsets`` within each complete sliding window."""
    hashes = np.zeros(max(len(words) - offsets[-1], 0), np.uint64)
    for offset in offsets:
        hashes *= _GOLDEN_RATIO_64
        hashes += words[offset : offset + len(hashes)]
    return mix64(hashes)


def distinct(rows: RaggedArray) -> RaggedArray:
    """Return each row's distinct values in ascending order. Sorts ``rows`` in place."""
    for row in rows:
        row.sort()
    is_first = np.ones(len(rows.values) + 1, bool)
    is_first[1:-1] = rows.values[1:] != rows.values[:-1]
    is_first[rows.bounds] = True
    return rows.where(is_first[:-1])


def shingle_sets(texts: pa.Array, length: int) -> RaggedArray:
    """Return the distinct hashes of each text's ``length``-word shingles.

    A text with fewer than ``length`` words yields one shingle, or none if it has no words.
    """
    words = word_hashes(texts)
    pad_sizes = np.maximum(length - words.sizes, 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
    counts = np.where(words.sizes > 0, words.sizes + pad_sizes - length + 1, 0)
    starts = concat_ranges(sizes_to_bounds(words.sizes + pad_sizes)[:-1], counts)
    return distinct(
        RaggedArray(
            window_hashes(padded, range(length))[starts], sizes_to_bounds(counts)
        )
    )

"""Document-level MinHash fingerprints (Broder, 1997) and similarity search."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.arrays import RaggedArray, block_slices, matrix_to_ragged, mix64
from quoteloom.llm.linking import similarity_classes
from quoteloom.llm.words import shingle_sets

# About one estimate in a million falls this many standard errors below the true similarity.
STANDARD_ERRORS = 5.3


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures of length ``permutations`` over shingles of ``shingle_words`` words.

    Documents are candidates if they match on an entire LSH band of ``band_rows`` values. With the
    default 32 bands, the false negative rate is 1 in 190,000 at similarity 0.75 and 1 in 20 million
    at 0.8.
    """

    permutations: int = 128
    band_rows: int = 4
    shingle_words: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.band_rows <= self.permutations or self.shingle_words < 1:
            raise ValueError(f"No band or shingle can be formed with {self}.")

    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        """Compute each set's signature using universal hashes ``(a * x + b) mod 2**64 >> 33``."""
        coefficients = mix64(
            np.arange(1, 2 * self.permutations + 1, dtype=np.uint64) + (self.seed << 32)
        )
        non_empty = shingles.sizes > 0
        starts = shingles.bounds[:-1][non_empty]
        permuted = np.empty_like(shingles.values)
        minima = np.empty((self.permutations, len(starts)), np.uint64)
        for minima_row, a, b in zip(
            minima, coefficients[0::2] | 1, coefficients[1::2], strict=True
        ):
            np.multiply(shingles.values, a, out=permuted)
            permuted += b
            np.minimum.reduceat(permuted, starts, out=minima_row)
        signatures = np.full((len(shingles), self.permutations), 2**31 - 1, np.uint32)
        signatures[non_empty] = minima.T >> 33
        return signatures

    def pack(self, signatures: np.ndarray) -> np.ndarray:
        return signatures.view(np.uint8)

    def estimate(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        is_match = other_sketches.view(np.uint32) == sketch.view(np.uint32)
        return np.count_nonzero(is_match, axis=1) / self.permutations

    def lowest_estimate(self, similarity: float) -> float:
        standard_error = math.sqrt(similarity * (1 - similarity) / self.permutations)
        return similarity - STANDARD_ERRORS * standard_error


def fingerprint(text: Column | str, minhash: MinHash = MinHash()) -> Column:
    """Compute the MinHash signature of the full text, of any length, as an integer array.

    Identical texts have identical signatures. Null texts and texts with no words all share the
    same signature.
    """

    @F.arrow_udf("array<int>")
    def minhash_signature(texts: pa.Array) -> pa.Array:
        shingle_blocks = (
            shingle_sets(texts[rows], minhash.shingle_words)
            for rows in block_slices(texts)
        )
        empty = np.empty((0, minhash.permutations), np.uint32)
        signatures = [empty, *map(minhash.signatures, shingle_blocks)]
        return matrix_to_ragged(np.concatenate(signatures).view(np.int32)).to_arrow()

    return minhash_signature(F.coalesce(text, F.lit("")))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching positions in two fingerprints."""
    is_match = F.zip_with(left, right, lambda a, b: a == b)
    return F.size(F.array_remove(is_match, False)) / F.size(left)


def similar_documents(
    documents: DataFrame, threshold: float = 0.75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Join documents on their LSH bands and verify the Jaccard similarity of candidate pairs.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ID reachable through
    verified matches) for every row. Duplicate rows get the same result, texts with no words never
    match, and long texts are not truncated. Empty input gives an empty result. The threshold is
    inclusive. Other columns are ignored.
    """
    return similarity_classes(documents, minhash, threshold)

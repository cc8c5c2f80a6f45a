"""Near-duplicate removal by b-bit MinHash (Li and König, 2010).

LSH bands use the full MinHash values. Only their lowest bits are kept for comparing candidates, so
a document's sketch is 64 bytes and a comparison takes a few XORs and popcounts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.fingerprints import MinHash
from quoteloom.llm.linking import similarity_classes
from quoteloom.llm.relational import deduplicate_by_key, exclude_documents


@dataclass(frozen=True)
class BitMinHash(MinHash):
    """Keeps the lowest ``bits`` of each MinHash value, packed into bit planes of 64-bit words.

    With the default 51 bands, the false negative rate at similarity 0.75 is one in a million.
    """

    permutations: int = 256
    band_rows: int = 5
    bits: int = 2

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.permutations % 64 or not 1 <= self.bits <= 8:
            raise ValueError(
                "Use a multiple of 64 permutations, and 1 to 8 bits of each."
            )

    def pack(self, signatures: np.ndarray) -> np.ndarray:
        planes = [(signatures & (1 << bit)) > 0 for bit in range(self.bits)]
        return np.packbits(np.hstack(planes), axis=1)

    def estimate(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        planes = np.split(
            others.view(np.uint64) ^ sketch.view(np.uint64), self.bits, axis=1
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(planes)).sum(axis=1)
        return self._corrected(1 - mismatches / self.permutations)

    def lowest_estimate(self, similarity: float) -> float:
        match_rate = similarity + (1 - similarity) / 2**self.bits
        return self._corrected(super().lowest_estimate(match_rate))

    def _corrected(self, match_rate: np.ndarray | float) -> np.ndarray | float:
        """Correct the match rate for random collisions in the low bits."""
        collision_rate = 1 / 2**self.bits
        return (match_rate - collision_rate) / (1 - collision_rate)


def find_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, minhash: BitMinHash = BitMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Candidates whose estimate is compatible with ``threshold`` are verified on their full shingle
    sets. The smallest id in each component is its ``component_id`` and is the document kept.
    Texts that are null or have no words are kept as singletons, and long texts are not truncated.
    Duplicate rows get the same result. Empty input gives empty output. Other columns are ignored.
    """
    components = similarity_classes(documents, minhash, threshold)
    return components.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, minhash: BitMinHash = BitMinHash()
) -> DataFrame:
    """Return one row per component of near-duplicates, preserving all columns.

    Among rows with the same id, the one whose text sorts last is kept.
    """
    flagged = find_near_duplicates(documents, threshold, minhash)
    return deduplicate_by_key(
        exclude_documents(documents, flagged.where("NOT kept")), "doc_id"
    )

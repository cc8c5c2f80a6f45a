"""Benchmark contamination detection using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's ``#`` positions and skips those at its ``-`` positions, so it
tolerates substitutions there. Document seeds are joined to benchmark seeds, and each match gives a
candidate alignment that is then verified word by word. Case and punctuation are ignored. A
bounded-size Bloom filter prunes non-matching seeds before the shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.arrays import Batches, iter_text_blocks
from quoteloom.llm.bloom import build_bloom_filter, probe_bloom_filter
from quoteloom.llm.relational import (
    join_lookup,
    salted_join,
    store,
    materialize_result,
    exclude_documents,
)
from quoteloom.llm.tables import select_keyed_texts
from quoteloom.llm.words import plain_word_hashes, window_hashes
from quoteloom.runtime import repartition_across_cores

log = logging.getLogger(__name__)

# Cap the Bloom filter at 32 MB of 64-bit cells. Overfilling only raises the false positive rate.
MAX_FILTER_CELLS = 1 << 22

_OVERLAP_COLUMNS = (
    "doc_id",
    "item_id",
    "start",
    "item_start",
    "length",
    "substitutions",
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _validate_lossless_masks(
    masks: tuple[str, ...], words: int, substitutions: int
) -> None:
    placements = [
        {start + offset for offset in offsets}
        for offsets in map(_mask_offsets, masks)
        for start in range(words - offsets[-1])
    ]
    for substituted in combinations(range(words), substitutions):
        if not any(placement.isdisjoint(substituted) for placement in placements):
            raise ValueError(
                f"The masks {masks} miss {words} words substituted at {substituted}."
            )


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for spaced seed matching.

    An overlap consists of windows of ``window`` words, each with at most ``substitutions``
    mismatches. The ``masks`` must be lossless: for any set of mismatch positions, at least one
    mask placement must avoid them all, so no overlap is missed.

    Items shorter than a window must match in full, with at most ``short_substitutions`` mismatches,
    and are found using ``short_masks``. Items shorter than all ``masks`` (seven words by default)
    are too short to indicate contamination. They never match, and a warning logs their count.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###-#--###", "##--###--##")
    short_substitutions: int = 1
    short_masks: tuple[str, ...] = ("#####", "##-###", "####-##")

    def __post_init__(self) -> None:
        _validate_lossless_masks(self.masks, self.window, self.substitutions)
        if self.shortest < self.window:
            _validate_lossless_masks(
                self.short_masks, self.shortest, self.tolerated(self.shortest)
            )

    @property
    def shortest(self) -> int:
        """The minimum length of a searchable item, in words."""
        return min(map(len, self.masks))

    def tolerated(self, item_length: int) -> int:
        """Return the maximum substitutions per window, or per item if shorter than a window."""
        if item_length >= self.window:
            return self.substitutions
        return min(self.substitutions, self.short_substitutions)

    def overlaps(
        self, is_match: np.ndarray, item_length: int
    ) -> Iterator[tuple[int, int]]:
        """Merge windows within the substitution limit into spans, trimming mismatched ends."""
        window = min(self.window, item_length)
        min_matches = window - self.tolerated(item_length)
        cumulative_matches = np.append(0, np.cumsum(is_match))
        starts = np.flatnonzero(
            cumulative_matches[window:] - cumulative_matches[:-window] >= min_matches
        )
        if len(starts):
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1):
                match_positions = run[0] + np.flatnonzero(
                    is_match[run[0] : run[-1] + window]
                )
                yield match_positions[0], match_positions[-1] + 1


def _count_words(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        yield pa.record_batch({"words": plain_word_hashes(block["text"]).sizes})


def _select_masks(items: DataFrame, spaced: SpacedSeeds) -> tuple[str, ...]:
    """Select masks based on item lengths, and warn if any items are too short to search for."""
    word_count = F.col("words")
    n_too_short, n_short = (
        items.mapInArrow(_count_words, "words long")
        .agg(
            F.count_if(word_count < spaced.shortest),
            F.count_if(word_count < spaced.window),
        )
        .first()
    )
    if n_too_short:
        log.warning(
            "Benchmark items under %d words, not searched: %d",
            spaced.shortest,
            n_too_short,
        )
    return spaced.masks + spaced.short_masks if n_short > n_too_short else spaced.masks


def _hash_seeds(
    batches: Batches,
    spaced: SpacedSeeds,
    masks: tuple[str, ...],
    bloom: Broadcast | None = None,
) -> Batches:
    """Yield benchmark seeds or, given their ``bloom`` filter, the document seeds that pass it."""
    for block in iter_text_blocks(batches):
        words = plain_word_hashes(block["text"])
        is_short = (words.sizes >= spaced.shortest) & (words.sizes < spaced.window)
        for mask_index, offsets in enumerate(map(_mask_offsets, masks)):
            seeds = window_hashes(words.values, offsets).view(np.int64) ^ mask_index
            starts = (
                np.arange(len(seeds))
                if bloom is None
                else probe_bloom_filter(seeds, bloom.value)
            )
            starts = starts[
                starts + offsets[-1] < words.bounds[words.row_of(starts) + 1]
            ]
            if bloom is None and mask_index >= len(spaced.masks):
                starts = starts[is_short[words.row_of(starts)]]
            if len(starts):
                rows = words.row_of(starts)
                columns = [
                    block[0].take(rows),
                    starts - words.bounds[rows],
                    seeds[starts],
                ]
                yield pa.record_batch(
                    columns, [block.schema.names[0], "position", "seed"]
                )


def _verify_candidates(batches: Batches, spaced: SpacedSeeds) -> Batches:
    """Compare candidate alignments word by word and yield the verified overlaps.

    Input must be grouped by ``doc_id``, with document texts first, followed by the candidate
    items and their ``shifts``.
    """
    doc_id, versions = None, {}
    for block in iter_text_blocks(batches):
        overlaps = []
        rows = block.drop_columns("text").to_pylist()
        for row, words in zip(rows, plain_word_hashes(block["text"])):
            if row["doc_id"] != doc_id:
                doc_id, versions = row["doc_id"], {}
            if row["item_id"] is None:
                versions[words.tobytes()] = words
            for doc_words, shift in product(versions.values(), row["shifts"] or ()):
                start = max(0, -shift)
                end = min(len(words), len(doc_words) - shift)
                if (
                    end - start < min(spaced.window, len(words))
                    or len(words) < spaced.shortest
                ):
                    continue
                is_match = words[start:end] == doc_words[start + shift : end + shift]
                for low, high in spaced.overlaps(is_match, len(words)):
                    location = (
                        doc_id,
                        row["item_id"],
                        start + low + shift,
                        start + low,
                    )
                    overlaps.append(
                        (*location, high - low, np.count_nonzero(~is_match[low:high]))
                    )
        if overlaps:
            yield pa.record_batch(
                list(np.array(overlaps, np.int64).T), _OVERLAP_COLUMNS
            )


def _compute_overlaps(
    texts: DataFrame, items: DataFrame, spaced: SpacedSeeds
) -> DataFrame:
    seed_schema = "position long, seed long"
    hash_seeds = partial(_hash_seeds, spaced=spaced, masks=_select_masks(items, spaced))
    benchmark_seeds = items.mapInArrow(hash_seeds, f"item_id long, {seed_schema}")
    benchmark_seeds = store(
        benchmark_seeds.withColumnRenamed("position", "item_position"),
        "benchmark-seeds",
    )
    bloom = texts.sparkSession.sparkContext.broadcast(
        build_bloom_filter(benchmark_seeds, "seed", MAX_FILTER_CELLS)
    )
    candidate_seeds = texts.mapInArrow(
        partial(hash_seeds, bloom=bloom), f"doc_id long, {seed_schema}"
    )
    alignments = (
        join_lookup(
            store(candidate_seeds, "seeds"), benchmark_seeds, "seed", salt_by="doc_id"
        )
        .selectExpr("doc_id", "item_id", "position - item_position AS shift")
        .distinct()
        .groupBy("doc_id", "item_id")
        .agg(F.collect_list("shift").alias("shifts"))
    )
    alignments = store(alignments, "alignments")
    candidate_docs = join_lookup(
        texts, alignments.select("doc_id").distinct(), "doc_id"
    )
    candidate_items = salted_join(alignments, items, "item_id", salt_by="doc_id")
    candidates = candidate_docs.unionByName(candidate_items, allowMissingColumns=True)
    candidates = repartition_across_cores(candidates, "doc_id").sortWithinPartitions(
        "doc_id", F.asc_nulls_first("item_id")
    )
    schema = ", ".join(f"{name} long" for name in _OVERLAP_COLUMNS)
    return candidates.mapInArrow(
        partial(_verify_candidates, spaced=spaced), schema
    ).distinct()


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, spaced: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find overlaps between documents and ``benchmark`` items (``item_id``, ``text``).

    Returns one row per overlap with ``doc_id`` and ``item_id``, plus ``start``, ``item_start``,
    ``length`` and ``substitutions`` measured in words. A null ``item_id`` is reported as -1.

    Null and empty texts never match, and long texts are not truncated. Tied items are all reported,
    and duplicate rows are reported once. If an ID has several texts in either table, overlaps are
    returned for all of them. The result is empty if either table is. Other columns are ignored.
    """
    items = select_keyed_texts(
        benchmark.select("item_id", "text").fillna({"item_id": -1}), key="item_id"
    )
    build = partial(_compute_overlaps, select_keyed_texts(documents), items, spaced)
    return materialize_result(documents.sparkSession, build, "overlaps")


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, spaced: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and ``longest_overlap`` per row."""
    overlaps_by_doc = find_overlaps(documents, benchmark, spaced).groupBy("doc_id")
    overlaps_by_doc = overlaps_by_doc.agg(
        F.count_distinct("item_id").alias("items"), F.max("length").alias("longest")
    )
    return (
        select_keyed_texts(documents)
        .join(overlaps_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS n_items",
            "coalesce(longest, 0) AS longest_overlap",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, spaced: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    overlaps = find_overlaps(documents, benchmark, spaced)
    return exclude_documents(documents, overlaps.select("doc_id").distinct())

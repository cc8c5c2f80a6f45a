"""Cluster similar documents with MinHash LSH, without materializing candidate pairs.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. The smallest id in each LSH bucket is its leader. Buckets with the same leader form a *group*,
   so a document is shuffled once per leader rather than once per band.
3. Groups are compared in *tiles* of bounded size. Sketches are compared first, and text is joined
   only for documents with a candidate match. Each tile returns a spanning forest of verified edges.
4. A group too large for one tile is randomly partitioned twice, which connects a large cluster of
   near-duplicates at linear cost. Members outside its largest component are then compared with all
   other members, so no edge that could merge two components is missed.
5. That would be quadratic for a large group of dissimilar texts that share boilerplate. Such a
   group is first re-bucketed by rare shingles (prefix filtering), which also preserves all edges.

Different texts with the same id are compared separately, by ``version``. The id gets all their edges.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.arrays import (
    Batches,
    RaggedArray,
    iter_groups,
    matrix_to_ragged,
    mix64,
    iter_text_blocks,
    utf8_bytes,
)
from quoteloom.llm.components import connected_components
from quoteloom.llm.prefix_filter import rare_shingle_buckets
from quoteloom.llm.relational import (
    join_lookup,
    repartition_and_sort,
    store,
    materialize_result,
)
from quoteloom.llm.tables import select_keyed_texts, text_version
from quoteloom.llm.words import shingle_sets

# A tile is one or two blocks of about this many shingles. Each document adds a fixed overhead,
# which also bounds the number of sketch comparisons.
BLOCK_SHINGLES = 1_000_000
_DOCUMENT_OVERHEAD = 500
# Each member of a split group is replicated once per non-core block. Above this many blocks it is
# cheaper to count the group's shingles for prefix filtering.
STRAY_BLOCKS = 16

_TEXT_KEY = ["doc_id", "version"]


class Sketcher(Protocol):
    """Interface for sketching shingle sets and estimating their similarity."""

    shingle_words: int
    band_rows: int

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return one MinHash signature row per set."""

    def pack(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each signature into a sketch, stored as a row of bytes."""

    def estimate(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between ``sketch`` and each of ``others``."""

    def lowest_estimate(self, similarity: float) -> float:
        """Return a high-confidence lower bound on the estimate for sets of this similarity."""


def _band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    n_bands = signatures.shape[1] // rows
    keys = np.tile(mix64(np.arange(n_bands, dtype=np.uint64)), (len(signatures), 1))
    for row in range(rows):
        keys = mix64(keys + signatures[:, row : n_bands * rows : rows])
    return keys.view(np.int64)


def _compute_sketches(batches: Batches, sketcher: Sketcher) -> Batches:
    for block in iter_text_blocks(batches):
        sets = shingle_sets(block["text"], sketcher.shingle_words)
        signatures = sketcher.signatures(sets)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "version": block["version"],
                "n_shingles": sets.sizes,
                "set_digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "bands": matrix_to_ragged(
                    _band_keys(signatures, sketcher.band_rows)
                ).to_arrow(),
                "sketch": [sketch.tobytes() for sketch in sketcher.pack(signatures)],
            }
        )


@dataclass(frozen=True)
class _TileComparator:
    """Compares documents within a tile. Those with the same ``label`` are already connected."""

    sketcher: Sketcher
    threshold: Fraction

    def _partners(
        self, sketches: np.ndarray, labels: np.ndarray, row: int
    ) -> np.ndarray:
        other_rows = np.flatnonzero(labels[:row] != labels[row])
        estimates = self.sketcher.estimate(sketches[row], sketches[other_rows])
        return other_rows[
            estimates >= self.sketcher.lowest_estimate(float(self.threshold))
        ]

    def screen(self, batches: Batches) -> Batches:
        for tile in iter_groups(batches, "tile"):
            sketches = utf8_bytes(tile["sketch"]).values.reshape(len(tile), -1)
            labels = tile["label"].to_numpy()
            is_candidate = np.zeros(len(tile), bool)
            for row in range(1, len(tile)):
                if len(candidates := self._partners(sketches, labels, row)):
                    is_candidate[candidates] = is_candidate[row] = True
            if is_candidate.any():
                yield tile.filter(is_candidate)

    def confirm(self, batches: Batches) -> Batches:
        threshold = self.threshold
        for tile in iter_groups(batches, "tile"):
            sketches = utf8_bytes(tile["sketch"]).values.reshape(len(tile), -1)
            sets = shingle_sets(tile["text"], self.sketcher.shingle_words)
            vocabulary, shingle_ids = np.unique(sets.values, return_inverse=True)
            sets, sizes = (
                RaggedArray(shingle_ids.astype(np.int32), sets.bounds),
                sets.sizes,
            )
            in_current_set = np.zeros(len(vocabulary), bool)
            initial_labels = tile["label"].to_numpy()
            labels = initial_labels.copy()
            for row in range(1, len(tile)):
                candidates = self._partners(sketches, labels, row)
                candidate_sets = sets.take(candidates)
                in_current_set[sets[row]] = True
                overlap = RaggedArray(
                    in_current_set[candidate_sets.values], candidate_sets.bounds
                ).sums()
                in_current_set[sets[row]] = False
                union = sizes[row] + sizes[candidates] - overlap
                matches = candidates[
                    overlap * threshold.denominator >= union * threshold.numerator
                ]
                if len(matches):
                    labels_to_merge = labels[np.append(matches, row)]
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
            changed = labels != initial_labels
            yield pa.record_batch({"a": initial_labels[changed], "b": labels[changed]})


def _lookup_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the texts referenced by ``rows``, deduplicated by ``(doc_id, version)``."""
    return join_lookup(
        texts, rows.select(_TEXT_KEY).distinct(), *_TEXT_KEY
    ).dropDuplicates(_TEXT_KEY)


def _links(
    tiles: DataFrame, sketches: DataFrame, texts: DataFrame, comparison: _TileComparator
) -> DataFrame:
    """Return verified edges between labels, given ``(tile, doc_id, version, label)`` rows."""
    sketches = sketches.select(*_TEXT_KEY, "sketch").dropDuplicates(_TEXT_KEY)
    with_sketches = tiles.join(sketches, _TEXT_KEY)
    candidates = repartition_and_sort(with_sketches, "tile").mapInArrow(
        comparison.screen, with_sketches.schema
    )
    candidates = store(candidates, "plausible")
    with_texts = candidates.join(_lookup_texts(candidates, texts), _TEXT_KEY)
    return repartition_and_sort(with_texts, "tile").mapInArrow(
        comparison.confirm, "a long, b long"
    )


def _block_count(condition: Column) -> Column:
    weight = F.when(condition, F.col("n_shingles") + _DOCUMENT_OVERHEAD).otherwise(0)
    return F.ceil(F.sum(weight) / BLOCK_SHINGLES)


def _candidate_groups(members: DataFrame) -> DataFrame:
    """Return ``(leader, doc_id, version, n_shingles, blocks)`` for texts sharing a ``bucket``."""
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    leaders = buckets.where("leader < last").drop("last")
    groups = (
        join_lookup(members, leaders, "bucket", salt_by="doc_id")
        .drop("bucket")
        .distinct()
    )
    groups = store(groups, "groups")
    block_counts = groups.groupBy("leader").agg(
        _block_count(F.lit(True)).alias("blocks")
    )
    return join_lookup(groups, block_counts, "leader", salt_by="doc_id")


def _assign_random_tiles(groups: DataFrame) -> DataFrame:
    replicated = groups.selectExpr(
        "*", "explode(sequence(1, least(blocks, 2))) AS deal"
    )
    return replicated.selectExpr(
        "xxhash64(leader, deal, pmod(xxhash64(doc_id, version, leader, deal), blocks)) AS tile",
        *_TEXT_KEY,
        "doc_id AS label",
    )


def _label_unresolved_groups(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of groups that still span several components, with a component ``label``.

    ``core`` is the label of the group's largest component. ``cores`` and ``strays`` are the block
    counts for its core and non-core members, respectively.
    """
    labelled = groups.join(components, "doc_id", "left").selectExpr(
        "leader", *_TEXT_KEY, "n_shingles", "coalesce(component_id, doc_id) AS label"
    )
    labelled = store(labelled, "labelled")
    counts = labelled.groupBy("leader", "label").count()
    core_labels = counts.groupBy("leader").agg(
        F.max(F.struct("count", "label"))["label"].alias("core")
    )
    labelled = join_lookup(labelled, core_labels, "leader", salt_by="doc_id")
    outside_core = F.col("label") != F.col("core")
    block_counts = labelled.groupBy("leader").agg(
        _block_count(outside_core).alias("strays"),
        _block_count(~outside_core).alias("cores"),
    )
    return join_lookup(
        labelled, block_counts.where("strays > 0"), "leader", salt_by="doc_id"
    )


def _assign_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that compare each non-core member with every other member of its group.

    Non-core blocks are numbered from zero, and core blocks have negative numbers.
    """
    block_pairs = members.withColumn("draw", F.hash(*_TEXT_KEY)).selectExpr(
        "*",
        "if(label <> core, pmod(draw, strays), -1 - pmod(draw, cores)) AS own",
        "explode(sequence(if(label <> core, -cores, 0), strays - 1)) AS other",
    )
    return block_pairs.where("own <> other").selectExpr(
        "xxhash64(leader, least(own, other), greatest(own, other)) AS tile",
        *_TEXT_KEY,
        "label",
    )


def _resolve_components(
    groups: DataFrame,
    initial_edges: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    comparison: _TileComparator,
) -> DataFrame:
    """Compute connected components from ``initial_edges`` and all edges within ``groups``."""

    def compute_components(tiles: DataFrame, *known_edges: DataFrame) -> DataFrame:
        edges = _links(tiles, sketches, texts, comparison)
        return connected_components(reduce(DataFrame.union, known_edges, edges))

    components = compute_components(_assign_random_tiles(groups), initial_edges)
    if (split_groups := groups.where("blocks > 1")).isEmpty():
        return components
    unresolved = _label_unresolved_groups(split_groups, components)
    is_oversized = F.col("strays") > STRAY_BLOCKS
    tiles = _assign_unresolved_tiles(unresolved.where(~is_oversized))
    if not (oversized_groups := unresolved.where(is_oversized)).isEmpty():
        group_texts = _lookup_texts(oversized_groups, texts)
        shingle_words = comparison.sketcher.shingle_words
        groups = _candidate_groups(
            rare_shingle_buckets(group_texts, shingle_words, comparison.threshold)
        )
        components = compute_components(_assign_random_tiles(groups), components)
        prefix_tiles = _assign_unresolved_tiles(
            _label_unresolved_groups(groups.where("blocks > 1"), components)
        )
        # A document may lead both an LSH and a prefix-filter group, so rehash to keep tiles distinct.
        tiles = tiles.union(prefix_tiles.withColumn("tile", F.xxhash64("tile")))
    return compute_components(tiles, components)


def _compute_similarity_classes(
    texts: DataFrame, comparison: _TileComparator
) -> DataFrame:
    sketches = texts.mapInArrow(
        partial(_compute_sketches, sketcher=comparison.sketcher),
        "doc_id long, version long, n_shingles long, set_digest binary, bands array<long>, "
        "sketch binary",
    )
    sketches = store(sketches, "sketches")
    id_reuse = sketches.groupBy("doc_id").agg(
        F.expr("min(version) < max(version) AS reused")
    )
    digest_groups = sketches.where("n_shingles > 0").groupBy("set_digest")
    digest_groups = digest_groups.agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    sketches = join_lookup(
        sketches,
        digest_groups.where("first < last"),
        "set_digest",
        how="left",
        salt_by="doc_id",
    ).withColumn("first", F.coalesce("first", "doc_id"))

    bucket_members = sketches.where("doc_id = first AND n_shingles > 0").selectExpr(
        "explode(bands) AS bucket", *_TEXT_KEY, "n_shingles"
    )
    # Duplicates are compared only via their representative, which needs an edge to their other texts.
    duplicate_edges = sketches.where("doc_id <> first").join(
        id_reuse.where("reused"), "doc_id"
    )
    duplicate_edges = duplicate_edges.select("doc_id", "first")
    components = _resolve_components(
        _candidate_groups(bucket_members), duplicate_edges, sketches, texts, comparison
    )
    components = components.withColumnRenamed("doc_id", "first")
    return join_lookup(
        sketches, components, "first", how="left", salt_by="doc_id"
    ).selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, first) AS component_id"
    )


def similarity_classes(
    documents: DataFrame, sketcher: Sketcher, threshold: float
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    Documents share an edge if their shingle sets have a Jaccard similarity of at least
    ``threshold``, and are clustered transitively. A text with no words matches nothing. Rows with
    the same id count as one document, which can match through any of its texts.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    comparison = _TileComparator(sketcher, Fraction(threshold).limit_denominator(10**6))
    build = partial(
        _compute_similarity_classes,
        select_keyed_texts(documents, text_version()),
        comparison,
    )
    return materialize_result(documents.sparkSession, build, "classes")

"""Find passages duplicated across documents, with length measured in words rather than bytes.

The *anchor* of a word window is its minimizer, the lowest hash among its n-grams of half the window
length, so identical windows have identical anchors. A *piece* is a run of consecutive windows with
the same anchor. Most pieces are resolved as a unit: either no other document has their anchor, or
another has all their windows. Only the remaining windows are compared individually, as 64-bit
hashes. Counts are aggregated and joins are salted, so very common passages do not cause skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.arrays import (
    Batches,
    RaggedArray,
    concat_ranges,
    run_bounds,
    sliding_minimum,
    iter_text_blocks,
    utf8_bytes,
)
from quoteloom.llm.relational import (
    join_lookup,
    join_array_lookup,
    store,
    materialize_result,
)
from quoteloom.llm.words import NON_SPACE, hash_spans, locate_words, window_hashes

_TEXT_KEY = ["doc_id", "version"]
_WINDOW_SCHEMA = "doc_id long, version long, start long, end long, digest long"


def _compute_windows(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the row index, byte span, digest and anchor of every sliding window in the texts."""
    buffer, starts, sizes = locate_words(texts, NON_SPACE)
    max_offset = window // 2
    ngram_hashes = window_hashes(
        hash_spans(buffer, starts.values, sizes), range(window - max_offset)
    )
    counts = np.maximum(starts.sizes - window + 1, 0)
    first_words = concat_ranges(starts.bounds[:-1], counts)
    rows = np.repeat(np.arange(len(texts)), counts)
    # Each text in the buffer is preceded by a space.
    text_offsets = utf8_bytes(texts).bounds[rows] + rows + 1
    return rows, {
        "start": starts.values[first_words] - text_offsets,
        "end": (starts.values + sizes)[first_words + window - 1] - text_offsets,
        "digest": window_hashes(ngram_hashes, (0, max_offset))[first_words].view(
            np.int64
        ),
        "anchor": sliding_minimum(ngram_hashes, max_offset + 1)[first_words].view(
            np.int64
        ),
    }


def _build_keyed_batch(
    block: pa.RecordBatch, rows: np.ndarray, columns: dict
) -> pa.RecordBatch:
    return pa.record_batch({key: block[key].take(rows) for key in _TEXT_KEY} | columns)


def _split_into_pieces(batches: Batches, window: int) -> Batches:
    """Emit one row per piece. A piece's digest is the sum of its window digests."""
    for block in iter_text_blocks(batches):
        rows, windows = _compute_windows(block["text"], window)
        piece_bounds = np.union1d(run_bounds(rows), run_bounds(windows["anchor"]))
        pieces = {
            "start": windows["start"][piece_bounds[:-1]],
            "end": windows["end"][piece_bounds[1:] - 1],
            "digest": RaggedArray(windows["digest"], piece_bounds).sums(),
            "anchor": windows["anchor"][piece_bounds[:-1]],
        }
        yield _build_keyed_batch(block, rows[piece_bounds[:-1]], pieces)


def _filter_windows_by_anchor(batches: Batches, window: int) -> Batches:
    """Emit one row per window whose anchor is in its text's ``wanted`` array."""
    for block in iter_text_blocks(batches):
        rows, windows = _compute_windows(block["text"], window)
        target_anchors = block["wanted"]
        target_keys = (
            target_anchors.flatten().to_numpy()
            ^ target_anchors.value_parent_indices().to_numpy()
        )
        mask = np.isin(windows.pop("anchor") ^ rows, target_keys)
        yield _build_keyed_batch(
            block, rows[mask], {name: values[mask] for name, values in windows.items()}
        )


def _find_shared_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return keys found in multiple documents, with the min (``first``) and max (``last``) id."""
    id_ranges = df.groupBy(*keys).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return id_ranges.where("first < last")


def _filter_shared_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` also appears in another document."""

    def join_shared_keys() -> DataFrame:
        candidates = store(df, "candidates")
        return join_lookup(
            candidates,
            _find_shared_keys(candidates, key).select(key),
            key,
            salt_by="doc_id",
        )

    return materialize_result(df.sparkSession, join_shared_keys, "shared")


def find_shared_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return byte spans covering every run of ``window`` words also found in another document.

    ``texts`` must have ``doc_id``, ``version`` and ``text``. Spans within a text may overlap.
    """
    pieces = texts.mapInArrow(
        partial(_split_into_pieces, window=window), f"{_WINDOW_SCHEMA}, anchor long"
    )
    pieces = _filter_shared_rows(pieces, "anchor")
    duplicate_keys = _find_shared_keys(pieces, "anchor", "digest")
    pieces = join_lookup(
        pieces, duplicate_keys, "anchor", "digest", how="left", salt_by="doc_id"
    )
    pieces = store(pieces, "pieces")

    # Keep two representatives per duplicated piece, since one may be the document being checked.
    unresolved_anchors = pieces.where("first IS NULL").select("anchor").distinct()
    representatives = pieces.where("first IS NULL OR doc_id IN (first, last)")
    candidates = join_lookup(
        representatives, unresolved_anchors, "anchor", salt_by="doc_id"
    )
    target_anchors = store(
        candidates.groupBy(*_TEXT_KEY).agg(F.collect_set("anchor").alias("wanted")),
        "wanted",
    )
    candidate_texts = join_array_lookup(
        texts, target_anchors, *_TEXT_KEY, items="wanted"
    ).where("wanted IS NOT NULL")
    windows = candidate_texts.mapInArrow(
        partial(_filter_windows_by_anchor, window=window), _WINDOW_SCHEMA
    )

    span_columns = [*_TEXT_KEY, "start", "end"]
    duplicate_spans = pieces.where("first IS NOT NULL").select(span_columns)
    return duplicate_spans.union(
        _filter_shared_rows(windows, "digest").select(span_columns)
    )

"""Exact substring deduplication across a corpus using sharded suffix arrays.

The *anchor* of a byte window is its minimizer: the lowest hash among its substrings of a given
shorter length. It depends only on the window's content, so equal windows have equal anchors at any
position. Texts are split into overlapping *pieces*, each a run of windows with the same anchor, and
pieces are sharded by anchor. Each shard's suffix array therefore covers all occurrences of its
windows, which makes the result exact.

Text is shuffled only when needed. A piece with a unique anchor contains no duplicate window, and
identical pieces are counted and suffix-sorted once. If an anchor has too many distinct pieces for
one shard, as at the boundary of a very common passage, they are split again using longer anchors
that distinguish them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.arrays import (
    Batches,
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
    run_bounds,
    sliding_minimum,
    iter_text_blocks,
    utf8_bytes,
    iter_group_aligned_batches,
)
from quoteloom.llm.induced_sorting import build_plcp_array, build_suffix_array
from quoteloom.llm.passages import find_shared_passages
from quoteloom.llm.relational import (
    join_lookup,
    join_array_lookup,
    repartition_and_sort,
    store,
    materialize_result,
)
from quoteloom.llm.tables import select_keyed_texts, text_version

SHARD_BYTES = 1 << 20
SLAB_WINDOWS = 1 << 16

_HASH_BASE = 0x9E3779B97F4A7C15
_SPAN_SCHEMA = "doc_id long, start long, end long"
_SPAN_ARRAY_DDL = "array<struct<start long, end long>>"


def _anchor_lengths(window: int) -> Iterator[int]:
    slack = window // 2
    while slack:
        yield window - slack
        slack //= 8
    yield window


def _split_into_pieces(batches: Batches, window: int, anchor: int) -> Batches:
    """Yield piece metadata for texts that start at byte offset ``origin`` in their documents.

    A piece is ``periodic`` if its anchor occurs in it more than once, so it may contain internal
    repeats.
    """
    width = window - anchor + 1
    powers, inverse_powers = (
        np.cumprod(np.full(SLAB_WINDOWS + window, factor, np.uint64))
        for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    for block in iter_text_blocks(batches, SHARD_BYTES):
        texts = utf8_bytes(block["text"])
        for slab_start in range(0, len(texts.values) - window + 1, SLAB_WINDOWS):
            slab = texts.values[slab_start : slab_start + SLAB_WINDOWS + window - 1]
            sums = np.append(np.uint64(0), np.cumsum(slab * powers[: len(slab)]))
            hashes = (sums[anchor:] - sums[:-anchor]) * inverse_powers[
                : len(sums) - anchor
            ]
            anchors = sliding_minimum(hashes, width)

            bounds = texts.bounds - slab_start
            split_points = np.append(bounds, bounds - window + 1).clip(0, len(anchors))
            runs = np.union1d(run_bounds(anchors), split_points)
            n_pieces = -(-np.diff(runs) // width)
            first_pos = np.repeat(runs[:-1], n_pieces) + width * concat_ranges(
                np.zeros_like(n_pieces), n_pieces
            )
            last_pos = np.append(first_pos[1:], len(anchors)) - 1
            rows = texts.row_of(first_pos + slab_start)
            in_bounds = last_pos + window <= bounds[rows + 1]
            first_pos = first_pos[in_bounds]
            last_pos = last_pos[in_bounds]
            rows = rows[in_bounds]

            repeats = (hashes[: len(anchors) - 1] == anchors[:-1]) & (
                anchors[:-1] == anchors[1:]
            )
            repeats = np.flatnonzero(repeats)
            extents, data = zip(
                first_pos.tolist(), (last_pos + window).tolist()
            ), memoryview(slab)
            digests = [
                xxhash.xxh3_64_intdigest(data[start:end]) for start, end in extents
            ]
            origins = block["origin"].to_numpy()[rows]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(rows),
                    "start": origins + first_pos - bounds[rows],
                    "end": origins + last_pos + window - bounds[rows],
                    "origin": origins,
                    "copies": block["copies"].take(rows),
                    "anchor": anchors[first_pos].view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                    "periodic": repeats.searchsorted(last_pos)
                    > repeats.searchsorted(first_pos),
                }
            )


def _extract_piece_bytes(batches: Batches) -> Batches:
    """Explode each text's ``wanted`` array into one row per piece, including the piece's bytes."""
    for block in iter_text_blocks(batches):
        texts, rows = (
            utf8_bytes(block["text"]),
            block["wanted"].value_parent_indices().to_numpy(),
        )
        requested = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
        offsets = texts.bounds[rows] - block["origin"].to_numpy()[rows]
        starts, ends = (
            requested[name].to_numpy() + offsets for name in ("start", "end")
        )
        pieces = [texts.values[start:end].tobytes() for start, end in zip(starts, ends)]
        yield requested.append_column("text", pa.array(pieces, pa.binary()))


def _search_shard(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans covered by duplicate windows, counting every copy of each piece."""
    piece_bytes = utf8_bytes(pieces["text"])
    text = b"\xff".join([*map(memoryview, piece_bytes), b""])
    suffix_array = build_suffix_array(text)
    group_ids = np.cumsum(build_plcp_array(text, suffix_array)[suffix_array] < window)

    weights = RaggedArray(
        np.zeros(len(text), np.uint8), sizes_to_bounds(piece_bytes.sizes + 1)
    )
    n_windows = piece_bytes.sizes - window + 1
    copies = pieces["copies"].to_numpy().clip(max=2)
    weights.values[concat_ranges(weights.bounds[:-1], n_windows)] = np.repeat(
        copies, n_windows
    )
    is_repeat = np.zeros(len(text), bool)
    is_repeat[suffix_array] = (
        np.bincount(group_ids, weights.values[suffix_array]) > 1
    )[group_ids]
    edges = np.flatnonzero(np.diff(is_repeat & (weights.values > 0), prepend=False))

    rows = weights.row_of(edges[0::2])
    offsets = pieces["start"].to_numpy()[rows] - weights.bounds[rows]
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(rows),
            "start": edges[0::2] + offsets,
            "end": edges[1::2] + offsets + window - 1,
        }
    )


def _search_shards(batches: Batches, window: int) -> Batches:
    for pieces, group_bounds in iter_group_aligned_batches(batches, "anchor"):
        shard_ids = utf8_bytes(pieces["text"]).bounds[group_bounds[:-1]] // SHARD_BYTES
        for start, end in pairwise(group_bounds[run_bounds(shard_ids)].tolist()):
            yield _search_shard(pieces[start:end], window)


def _find_recurring_pieces(stretches: DataFrame, window: int, anchor: int) -> DataFrame:
    pieces = stretches.mapInArrow(
        partial(_split_into_pieces, window=window, anchor=anchor),
        f"{_SPAN_SCHEMA}, origin long, copies long, anchor long, digest long, periodic boolean",
    )
    pieces = store(pieces, "pieces")
    anchor_counts = pieces.groupBy("anchor").agg(
        F.expr("sum(copies + int(periodic)) AS times")
    )
    recurring_anchors = anchor_counts.where("times > 1").select("anchor")
    return join_lookup(pieces, recurring_anchors, "anchor", salt_by="doc_id")


def _with_piece_text(pieces: DataFrame, stretches: DataFrame) -> DataFrame:
    """Add each piece's ``text``, shuffling only the text segments that contain a piece."""
    metadata = pieces.select("doc_id", "start", "end", "copies", "anchor", "crowded")
    requested = pieces.groupBy("doc_id", "origin").agg(
        F.collect_list(F.struct(*metadata.columns)).alias("wanted")
    )
    requested = store(requested, "wanted")
    segments = join_lookup(stretches, requested.select("doc_id").distinct(), "doc_id")
    schema = f"{metadata.schema.toDDL()}, text binary"
    return segments.join(requested, ["doc_id", "origin"]).mapInArrow(
        _extract_piece_bytes, schema
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals in each row's sorted ``spans``.

    With end offsets sorted independently, a gap occurs wherever an end precedes the next start.
    """
    endpoints = spans_df.selectExpr(
        "*", "spans.start AS starts", "sort_array(spans.end) AS ends"
    )
    starts = "filter(starts, (edge, n) -> coalesce(get(ends, n - 1) < edge, true))"
    ends = "filter(ends, (edge, n) -> coalesce(edge < get(starts, n + 1), true))"
    spans = f"zip_with({starts}, {ends}, (a, b) -> named_struct('start', a, 'end', b))"
    return endpoints.selectExpr("doc_id", "version", f"{spans} AS spans")


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the sorted, merged ``spans`` of repeated windows per ``doc_id`` and ``version``.

    Intermediate offsets encode the version in their upper 32 bits.
    """
    stretches = texts.selectExpr(
        "doc_id", "version << 32 AS origin", "1L AS copies", "text"
    )
    span_dfs = []
    for anchor in _anchor_lengths(window):
        build_pieces = partial(_find_recurring_pieces, stretches, window, anchor)
        pieces = materialize_result(texts.sparkSession, build_pieces, "recurring")
        variants = pieces.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies"),
            F.bool_or("periodic").alias("periodic"),
            *(
                F.first(name).alias(name)
                for name in ("doc_id", "origin", "start", "end")
            ),
        )
        variants = store(variants, "variants")
        duplicate_keys = variants.where("copies > 1").select("anchor", "digest")
        span_dfs.append(
            join_lookup(pieces, duplicate_keys, "anchor", "digest", salt_by="doc_id")
        )

        anchors = variants.groupBy("anchor").agg(
            F.expr(
                "min(copies) = 1 AND (count(*) > 1 OR bool_or(periodic)) AS undecided"
            ),
            F.expr(
                f"sum(end - start) > {SHARD_BYTES} AND {anchor} < {window} AS crowded"
            ),
        )
        unresolved = join_lookup(
            variants, anchors.where("undecided"), "anchor", salt_by="digest"
        )
        pieces_with_text = store(_with_piece_text(unresolved, stretches), "loaded")
        shards = repartition_and_sort(pieces_with_text.where("NOT crowded"), "anchor")
        span_dfs.append(
            shards.mapInArrow(partial(_search_shards, window=window), _SPAN_SCHEMA)
        )

        skewed_pieces = pieces_with_text.where("crowded")
        stretches = skewed_pieces.selectExpr(
            "doc_id", "start AS origin", "copies", "text"
        )
        if stretches.isEmpty():
            break
    spans = reduce(
        DataFrame.union, (df.select("doc_id", "start", "end") for df in span_dfs)
    )
    span = F.struct(
        *(F.col(name).bitwiseAND(2**32 - 1).alias(name) for name in ("start", "end"))
    )
    per_text = spans.groupBy("doc_id", F.shiftright("start", 32).alias("version"))
    return _merge_spans(per_text.agg(F.sort_array(F.collect_set(span)).alias("spans")))


def _find_passage_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the sorted, merged spans of shared ``passages`` per ``doc_id`` and ``version``."""
    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    per_text = (
        find_shared_passages(texts, window).groupBy("doc_id", "version").agg(spans)
    )
    return _merge_spans(per_text).withColumnRenamed("spans", "passages")


def _remove_spans(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        texts, spans = block["text"].to_pylist(), [[] for _ in range(len(block))]
        for row in np.flatnonzero(block["spans"].is_valid()):
            starts, ends = (
                field.to_pylist() for field in block["spans"][row].values.flatten()
            )
            spans[row] = list(zip(starts, ends))
            texts[row] = b"".join(
                texts[row][a:b] for a, b in zip([0, *ends], [*starts, None])
            )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": utf8_bytes(block["text"]).sizes,
                "spans": pa.array(spans, block["spans"].type),
                "kept": pa.array(texts, pa.binary()),
            }
            | (
                {"passages": block["passages"]}
                if "passages" in block.column_names
                else {}
            )
        )


def remove_repeats(
    documents: DataFrame, min_bytes: int = 400, *, passage_words: int | None = None
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Duplicates are detected in the original input and all occurrences are removed, including those
    that overlap or fall within one text. Returns each row's ``doc_id``, ``n_bytes``, the merged
    ``spans`` removed as UTF-8 byte offsets (end exclusive), and the remaining bytes as ``kept``,
    which may be cut mid-character. Null texts are treated as empty, and long texts are not
    truncated. Duplicate rows count as repeats of each other, and distinct texts with the same ID
    are treated as separate texts. Empty input produces empty output. Other columns are ignored.

    A copied passage of many short words can be shorter than ``min_bytes``. If ``passage_words`` is
    set, an extra ``passages`` column holds the merged byte spans of word n-grams of that length
    that also occur under another ``doc_id``, ignoring whitespace and ASCII case differences. These
    are only reported and do not affect what is removed.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}.")
    if passage_words is not None and passage_words < 2:
        raise ValueError(f"passage_words must be at least 2, not {passage_words}.")
    spark = documents.sparkSession
    keys = ["doc_id", "version"]
    texts = select_keyed_texts(documents, text_version()).withColumn(
        "text", F.col("text").cast("binary")
    )
    spans = materialize_result(
        spark, partial(_find_repeated_spans, texts, min_bytes), "repeats"
    )
    schema = f"doc_id long, n_bytes long, spans {_SPAN_ARRAY_DDL}, kept binary"
    if passage_words is None:
        return join_array_lookup(texts, spans, *keys, items="spans").mapInArrow(
            _remove_spans, schema
        )

    passages = materialize_result(
        spark, partial(_find_passage_spans, texts, passage_words), "passages"
    )
    span_lookup = store(spans.join(passages, keys, "full"), "repeats")
    items = F.flatten(F.array_compact(F.array("spans", "passages")))
    deduplicated = join_array_lookup(texts, span_lookup, *keys, items=items).mapInArrow(
        _remove_spans, f"{schema}, passages {_SPAN_ARRAY_DDL}"
    )
    return deduplicated.withColumn("passages", F.coalesce("passages", F.array()))

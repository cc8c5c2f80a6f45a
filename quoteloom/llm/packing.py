"""Pack documents into training sequences with bounded-space best-fit bin packing.

Each partition is tokenized and packed in one streaming pass, with a fixed number of open windows
(Csirik and Johnson, 2001). Only windows still underfilled at the end of a partition are shuffled
and repacked.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.arrays import Batches, iter_text_blocks
from quoteloom.llm.relational import store
from quoteloom.llm.tables import select_keyed_texts
from quoteloom.llm.tokenizing import Encoder

# Target number of leftover pieces per merge task. Each task may end with one short sequence.
PIECES_PER_MERGE = 2_000

_ID_TYPE = np.dtype("<u4")
_WINDOWS_PER_BATCH = 64
_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, leftover boolean"
)


@dataclass(frozen=True)
class Packing:
    """Packing configuration: sequences hold ``length`` tokens and documents end with ``end_id``.

    When a piece fits none of the ``open_windows``, the fullest is emitted. If that would leave more
    than ``max_padding`` tokens unused, the piece is split to fill the window first.
    """

    length: int = 2048
    open_windows: int = 64
    max_padding: int = 16
    end_id: int = 1

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(f"Nothing can be packed with {self}.")


class Piece(NamedTuple):
    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def fill_from(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head = piece.ids[: self.free].copy()
        self.pieces.append(piece._replace(ids=head))
        self.free -= len(head)
        return piece._replace(start=piece.start + len(head), ids=piece.ids[len(head) :])


def pack_best_fit(pieces: Iterable[Piece], packing: Packing) -> Iterator[Window]:
    """Pack pieces by best fit, yielding windows as they close and flushing the rest at the end."""
    free_space, windows = attrgetter("free"), []
    for piece in pieces:
        while size := len(piece.ids):
            if (best_index := bisect_left(windows, size, key=free_space)) < len(
                windows
            ):
                window = windows.pop(best_index)
            elif size >= packing.length or len(windows) < packing.open_windows:
                window = Window(packing.length)
            elif (window := windows.pop(0)).free <= packing.max_padding:
                yield window
                continue
            piece = window.fill_from(piece)
            if window.free:
                insort(windows, window, key=free_space)
            else:
                yield window
    yield from windows


def _windows_to_batches(
    windows: Iterable[Window], packing: Packing, merged: bool
) -> Batches:
    first_id = (2 * TaskContext.get().partitionId() + merged) << 32
    column_names = [column.split()[0] for column in _SCHEMA.split(", ")]
    for window_batch in itertools.batched(
        enumerate(windows, first_id), _WINDOWS_PER_BATCH
    ):
        rows = []
        for sequence_id, window in window_batch:
            offset = 0
            is_leftover = window.free > packing.max_padding
            for doc_id, start, doc_tokens, ids in window.pieces:
                id_bytes = ids.astype(_ID_TYPE, copy=False).tobytes()
                piece = (doc_id, start, len(ids), id_bytes, doc_tokens)
                rows.append((*piece, sequence_id, offset, is_leftover))
                offset += len(ids)
        yield pa.record_batch([*map(pa.array, zip(*rows))], column_names)


def _get_cached_encoder(tokenizer: Broadcast) -> Encoder:
    """Return the encoder, stored on the worker's broadcast to reuse its word cache across tasks."""
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


def _pack_documents(
    batches: Batches, tokenizer: Broadcast, packing: Packing
) -> Batches:
    def tokenize_documents() -> Iterator[Piece]:
        for block in iter_text_blocks(batches):
            encoded = _get_cached_encoder(tokenizer).encode(block["text"])
            for doc_id, ids in zip(block["doc_id"].to_pylist(), encoded):
                yield Piece(
                    doc_id, 0, len(ids) + 1, np.append(ids, np.uint32(packing.end_id))
                )

    return _windows_to_batches(
        pack_best_fit(tokenize_documents(), packing), packing, merged=False
    )


def _repack_leftovers(batches: Batches, packing: Packing) -> Batches:
    """Repack leftover pieces, longest first, then pack the remainder with a single open window."""
    pieces = (
        Piece(
            row["doc_id"],
            row["start"],
            row["doc_tokens"],
            np.frombuffer(row["ids"], _ID_TYPE),
        )
        for batch in batches
        for row in batch.to_pylist()
    )

    def iter_windows() -> Iterator[Window]:
        remaining_pieces = []
        for window in pack_best_fit(pieces, packing):
            if window.free > packing.max_padding:
                remaining_pieces += window.pieces
            else:
                yield window
        yield from pack_best_fit(remaining_pieces, replace(packing, open_windows=1))

    return _windows_to_batches(iter_windows(), packing, merged=True)


def pack(
    documents: DataFrame, tokenizer_file: str, packing: Packing = Packing()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Each token is in exactly one piece.

    A piece has ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``, ``ids``
    as little-endian unsigned 32-bit integers, and its ``offset`` in the sequence ``sequence_id``.
    Only the last sequence of each merge task can be more than ``max_padding`` tokens short.
    Best-fit ties go to the least recently updated window. A null or empty text yields only the end
    id, and a long text fills sequences of its own. Duplicate rows are each packed. Empty input
    gives empty output. Other columns are ignored.

    ``tokenizer_file`` only needs to be readable on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    pack_partition = partial(_pack_documents, tokenizer=tokenizer, packing=packing)
    pieces = store(
        select_keyed_texts(documents).mapInArrow(pack_partition, _SCHEMA), "pieces"
    )

    leftovers = pieces.where("leftover")
    merged = (
        leftovers.repartition(leftovers.count() // PIECES_PER_MERGE + 1)
        .sortWithinPartitions(F.desc("length"), "doc_id", "start")
        .mapInArrow(partial(_repack_leftovers, packing=packing), _SCHEMA)
    )
    return pieces.where("NOT leftover").union(store(merged, "merged")).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and piece ``offsets``.

    The ids are padded to ``length`` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        length
    )
    padding = F.lit(np.array(pad_id, _ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(ids, (padded_length * _ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
    )

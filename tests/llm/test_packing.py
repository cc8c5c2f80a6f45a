import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quoteloom.llm import jobs, packing, tokenizing
from quoteloom.llm.packing import (
    Packing,
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_corpus,
    read_dataset_rows,
    drop_null_ids,
    random_text,
)


def expected_token_ids(rows):
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_file())
    return {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in drop_null_ids(rows)
    }


def check_and_get_sequence_lengths(pieces, rows, token_ids):
    """Validate the packed pieces and return the sorted sequence lengths.

    Sequences must have no gaps, and every token of each row must be in exactly one piece.
    """
    lengths = defaultdict(int)
    coverage = {doc_id: np.zeros(len(ids)) for doc_id, ids in token_ids.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        assert (
            piece.doc_tokens
            == len(token_ids[piece.doc_id])
            >= piece.start + piece.length
        )
        lengths[piece.sequence_id] += piece.length
        coverage[piece.doc_id][piece.start : piece.start + piece.length] += 1
    row_counts = Counter(doc_id for doc_id, _ in rows)
    assert all(
        (counts == row_counts[doc_id]).all() for doc_id, counts in coverage.items()
    )
    return sorted(lengths.values())


def pack_piece_lengths(lengths, **settings):
    pieces = (
        Piece(doc_id, 0, size, np.zeros(size)) for doc_id, size in enumerate(lengths)
    )
    windows = pack_best_fit(pieces, Packing(length=10, open_windows=2, **settings))
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


def test_packing_picks_best_fit_window_and_evicts_fullest():
    assert pack_piece_lengths([6, 7, 2, 5, 4], max_padding=10) == [[7, 2], [6, 4], [5]]


def test_splits_piece_only_when_too_long_or_to_avoid_padding():
    assert pack_piece_lengths([6, 23], max_padding=10) == [[10], [10], [6, 3]]
    assert pack_piece_lengths([6, 7, 5], max_padding=2) == [[7, 3], [6, 2]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 128)
    monkeypatch.setattr(tokenizing, "CACHED_IDS", 1200)
    tokenizer_json = Path(jobs.default_tokenizer_file()).with_name(name).read_text()
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    edge_cases = [
        *EDGE_CASE_TEXTS[1:],
        " it's  'S e ́ é \x1c\x85 12,5 <|endoftext|>x ",
    ]
    edge_cases += ["<|ENDOFTEXT|>", "^ B^ ÉA'! it's!'s 'S", "J\u030c"]
    for seed in range(4):
        texts = [random_text(seed, 100, 200), *edge_cases]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(["skip", *texts])[1:])
        ] == expected


def test_packs_and_assembles_edge_case_rows_without_token_loss(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_MERGE", 25)
    rows = make_edge_case_rows(
        [
            *(random_text(seed, 5 + seed % 30) for seed in range(200)),
            random_text(0, 20_000),
        ]
    )
    token_ids = expected_token_ids(rows)
    pieces_df = pack(
        make_corpus(spark, rows), jobs.default_tokenizer_file(), Packing(100, 8, 2)
    )
    pieces = pieces_df.collect()
    lengths = check_and_get_sequence_lengths(pieces, rows, token_ids)
    assert lengths[3] >= 98 and lengths[-1] == 100

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 100, pad_id=7).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assembled = np.frombuffer(sequence.ids, "<u4")
        expected = token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert (assembled[piece.offset : piece.offset + piece.length] == expected).all()
        assert (
            assembled[sequence.n_tokens :] == 7
        ).all() and piece.offset in sequence.offsets
        assert len(assembled) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 100
        )


def test_job_keeps_padding_under_one_percent(spark, data_dirs):
    rows = read_dataset_rows(data_dirs["medium"])
    token_ids = expected_token_ids(rows)
    pieces = jobs.packed_pieces(spark, data_dirs["medium"]).collect()
    lengths = check_and_get_sequence_lengths(pieces, rows, token_ids)
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_empty_input_has_no_pieces(spark):
    assert pack(make_corpus(spark, []), jobs.default_tokenizer_file()).isEmpty()

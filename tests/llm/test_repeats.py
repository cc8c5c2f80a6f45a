import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quoteloom.llm import jobs, relational, repeats
from quoteloom.llm.induced_sorting import build_plcp_array, build_suffix_array
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    read_dataset_rows,
    drop_null_ids,
    random_text,
    collect_tuples,
)
from tests.test_query_plans import get_final_plan_nodes, find_shuffle_nodes


def brute_force_repeats(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in drop_null_ids(rows)]
    counts = Counter(
        raw[i : i + window] for _, raw in texts for i in range(len(raw) - window + 1)
    )
    results = []
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        deduplicated = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        results.append((doc_id, len(text), spans, deduplicated))
    return sorted(results)


def brute_force_passages(rows, window):
    """Return each row's merged byte spans of ``window``-word n-grams shared with another ID."""
    inverted_index, texts = defaultdict(set), []
    for doc_id, text in drop_null_ids(rows):
        raw = (text or "").encode().lower()
        words = list(re.finditer(rb"\S+", raw))
        spans = [
            (first.start(), last.end())
            for first, last in zip(words, words[window - 1 :])
        ]
        ngrams = {
            (start, end): b" ".join(raw[start:end].split()) for start, end in spans
        }
        for ngram in ngrams.values():
            inverted_index[ngram].add(doc_id)
        texts.append((doc_id, len(raw), ngrams))
    results = []
    for doc_id, size, ngrams in texts:
        shared_mask = bytearray(size)
        for (start, end), ngram in ngrams.items():
            if len(inverted_index[ngram]) > 1:
                shared_mask[start:end] = b"\1" * (end - start)
        results.append(
            (doc_id, size, [match.span() for match in re.finditer(b"\1+", shared_mask)])
        )
    return sorted(results)


def collect_passages(spark, rows, window):
    result_df = repeats.remove_repeats(make_corpus(spark, rows), passage_words=window)
    return collect_tuples(result_df, "doc_id", "n_bytes", "passages")


@settings(deadline=None, max_examples=300)
@given(st.one_of(st.binary(max_size=80), st.text("ab", max_size=200).map(str.encode)))
@example(b"abaababaabaab" * 40)
@example(b"\x00" * 30 + b"\xff" * 30)
def test_induced_sorting_matches_naive_suffix_sort(text):
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    suffixes = [b"", *(text[i:] for i in suffix_array)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert build_plcp_array(text, suffix_array)[suffix_array].tolist() == expected_lcp


def test_removal_matches_brute_force_on_boundary_periodic_and_edge_case_rows(spark):
    shared = random_text(1, 200)[:400]
    too_short = random_text(2, 200)[:399]
    long_text = random_text(3, 40_000)
    rows = make_edge_case_rows(
        [
            random_text(4, 100),
            f"1{shared}2{too_short}3",
            f"4{too_short}5{shared}",
            shared[:200],
            shared[200:],
            "y" * 400,
            "z" * 401,
            "é😀 " * 300,
            f"{random_text(5, 90)}|{random_text(6, 300)}|{random_text(5, 90)}",
            long_text,
            long_text[65_000:66_000],
        ]
    )
    actual = collect_tuples(repeats.remove_repeats(make_corpus(spark, rows)))
    assert actual == brute_force_repeats(rows, 400)
    boundary_spans = [spans for _, _, spans, _ in actual[2:8]]
    assert boundary_spans == [[(1, 401)], [(401, 801)], [], [], [], [(0, 401)]]


def test_sharding_skewed_anchors_finds_all_repeats(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 600)
    monkeypatch.setattr(repeats, "SLAB_WINDOWS", 500)
    rng = random.Random(1)

    def make_noise():
        return "".join(rng.choices("abcd", k=rng.randrange(30)))

    rows = [
        (doc_id, f"{make_noise()}ubiquitous{make_noise()}") for doc_id in range(300)
    ]
    expected = brute_force_repeats(rows, 14)
    assert 0 < sum(not spans for _, _, spans, _ in expected) < 100
    assert (
        collect_tuples(repeats.remove_repeats(make_corpus(spark, rows), 14)) == expected
    )


def test_job_matches_brute_force(spark, data_dirs):
    rows = read_dataset_rows(data_dirs["small"])
    removals = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeats(rows, 400)
    ]
    expected = [
        (*removal, sum(end - start for start, end in spans), len(spans))
        for removal, (_, _, spans) in zip(
            removals, brute_force_passages(rows, 51), strict=True
        )
    ]
    assert (
        collect_tuples(jobs.repeated_substrings(spark, data_dirs["small"])) == expected
    )


def test_job_reports_shared_passages_too_short_to_remove(spark, tmp_path):
    shared = random_text(1, 51)
    too_short = random_text(2, 50)
    unshared = random_text(3, 51)
    assert len(shared) < 400
    texts = [
        f"a {shared} b",
        f"c {shared}",
        f"d {too_short} e",
        f"f {too_short}",
        f"{unshared} g {unshared}",
    ]
    pq.write_table(
        pa.table({"doc_id": range(5), "text": texts}), tmp_path / "documents.parquet"
    )
    passage_stats = [(len(shared), 1)] * 2 + [(0, 0)] * 3
    assert collect_tuples(jobs.repeated_substrings(spark, str(tmp_path))) == [
        (
            doc_id,
            len(text),
            0,
            0,
            hashlib.sha256(text.encode()).hexdigest(),
            *passage_stats[doc_id],
        )
        for doc_id, text in enumerate(texts)
    ]


def test_passages_match_brute_force_on_periodic_rewrapped_and_edge_case_rows(spark):
    shared = random_text(1, 60)
    repeated = random_text(2, 51)
    long_text = random_text(3, 60_000)
    rows = make_edge_case_rows(
        [
            random_text(4, 100),
            f"é😀 {shared}\n",
            shared.upper().replace(" ", "\r\n"),
            " ".join(shared.split()[:30]),
            " ".join(shared.split()[30:]),
            "y " * 51,
            "y " * 500,
            "z " * 500,
            f"{random_text(5, 60)} {repeated} {random_text(6, 120)} {repeated} {random_text(7, 60)}",
            f"{random_text(5, 60)} {repeated} {random_text(6, 60)}",
            long_text,
            long_text[270_000:270_350],
        ]
    )
    rows.append((0, f"so {shared} {rows[0][1]}"))
    assert collect_passages(spark, rows, 51) == brute_force_passages(rows, 51)


@pytest.mark.parametrize("window", [8, 9])
def test_finds_all_passages_around_high_frequency_phrase(
    spark, without_broadcasts, window
):
    rows = [
        (n, f"{random_text(n, n % 20, 4)} all of them say so {random_text(-n, 9, 3)}")
        for n in range(300)
    ]
    expected = brute_force_passages(rows, window)
    assert len({len(spans) for _, _, spans in expected}) > 1
    assert collect_passages(spark, rows, window) == expected


def test_empty_input_has_no_passages(spark):
    assert collect_passages(spark, [], 51) == []
    with pytest.raises(ValueError, match="at least 2"):
        collect_passages(spark, [], 1)


def test_empty_input_has_no_repeats(spark):
    assert repeats.remove_repeats(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        repeats.remove_repeats(make_corpus(spark, []), 0)


@pytest.mark.parametrize("broadcast_rows, shuffled", [(3, 0), (2, 2)])
def test_span_join_avoids_sort_and_shuffles_only_above_broadcast_threshold(
    spark, monkeypatch, without_broadcasts, broadcast_rows, shuffled
):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", broadcast_rows)
    passage = random_text(1, 500)
    rows = [
        (1, f"1{passage}2{passage}3"),
        (2, f"4{passage}5"),
        (3, random_text(2, 100)),
        (4, None),
    ]
    result_df = repeats.remove_repeats(
        relational.store(make_corpus(spark, rows), "texts")
    )
    nodes = get_final_plan_nodes(result_df)
    assert len(find_shuffle_nodes(nodes)) == shuffled and not any(
        "Sort" in node for node in nodes
    )
    assert collect_tuples(result_df) == brute_force_repeats(rows, 400)

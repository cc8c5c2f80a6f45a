import re
from itertools import combinations

import pytest

from quoteloom.llm import decontamination, jobs
from quoteloom.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    read_dataset_rows,
    drop_null_ids,
    random_text,
    replace_words,
    collect_tuples,
)

BENCHMARK_ITEM = random_text(100, 40, 10**6)


def benchmark(spark, *rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def overlap_by_brute_force(text, item):
    doc_words, item_words = text.split(), item.split()
    return any(
        sum(a != b for a, b in zip(doc_words[i : i + 13], item_words[j : j + 13])) <= 2
        for i in range(len(doc_words) - 12)
        for j in range(len(item_words) - 12)
    )


def test_window_matches_with_any_two_substitutions_but_not_three(spark):
    window = " ".join(BENCHMARK_ITEM.split()[10:23])
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (n, f"{random_text(n, 5)} {replace_words(window, positions)} end")
        for n, positions in enumerate(edits)
    ]
    flagged_df = flag_contamination(
        make_corpus(spark, rows), benchmark(spark, (1, BENCHMARK_ITEM))
    )
    expected = [(n, len(positions) == 2) for n, positions in enumerate(edits)]
    assert collect_tuples(flagged_df, "doc_id", "contaminated") == expected


def test_short_items_allow_one_substitution_and_items_below_min_length_are_logged(
    spark, caplog
):
    items = [
        (n_words, random_text(200 + n_words, n_words, 10**6))
        for n_words in range(5, 13)
    ]
    cases = [
        (replace_words(item, positions), n_words >= 7 and n_substitutions < 2)
        for n_words, item in items
        for n_substitutions in range(3)
        for positions in combinations(range(n_words), n_substitutions)
    ]
    rows = [(n, f"{random_text(n, n % 3)} {text}") for n, (text, _) in enumerate(cases)]
    flagged_df = flag_contamination(make_corpus(spark, rows), benchmark(spark, *items))
    assert collect_tuples(flagged_df, "doc_id", "contaminated") == [
        (n, flag) for n, (_, flag) in enumerate(cases)
    ]
    assert "Benchmark items under 7 words, not searched: 2" in caplog.messages


def test_overlaps_match_brute_force_with_saturated_filter(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 2)
    rows = [(n, random_text(n, 40, 3)) for n in range(150)]
    items = [(n, random_text(n, 20, 3)) for n in range(1000, 1008)]
    expected = {
        (d, i) for d, a in rows for i, b in items if overlap_by_brute_force(a, b)
    }
    overlaps_df = find_overlaps(make_corpus(spark, rows), benchmark(spark, *items))
    assert (
        set(collect_tuples(overlaps_df, "doc_id", "item_id")) == expected
        and len(expected) > 10
    )


def test_locates_overlaps_in_edge_case_rows(spark):
    short_item = "Été gives just these seven short words"
    items_df = benchmark(
        spark,
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, short_item),
        (3, None),
        (4, "one"),
    )
    rows = make_edge_case_rows(
        [
            f"{random_text(1, 70_000)} {replace_words(BENCHMARK_ITEM, [8, 20, 30])}",
            "!! ".join(BENCHMARK_ITEM.upper().split()[20:]),
            f"so {short_item.upper()}.",
            replace_words(short_item, [3]),
            " ".join(BENCHMARK_ITEM.split()[:9]),
            " ".join(BENCHMARK_ITEM.split()[9:18]),
        ]
    )
    docs_df = make_corpus(spark, rows, partitions=1)
    assert collect_tuples(find_overlaps(docs_df, items_df)) == [
        (0, 1, 70_000, 0, 40, 3),
        (1, 1, 0, 20, 20, 0),
        (2, -1, 1, 0, 7, 0),
        (3, -1, 0, 0, 7, 1),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_tuples(clean_df, "doc_id", "text") == sorted(
        row for row in drop_null_ids(rows) if row[0] > 3
    )


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(spark, data_dirs):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text)
        for (text,) in read_dataset_rows(data_dirs["medium"], "benchmark", "text")
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in read_dataset_rows(data_dirs["medium"])
    ]
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts
    )
    flagged_df = jobs.benchmark_contamination(spark, data_dirs["medium"])
    assert collect_tuples(flagged_df, "doc_id", "contaminated") == expected and any(
        flag for _, flag in expected
    )


def test_empty_inputs_have_no_overlaps(spark):
    assert find_overlaps(
        make_corpus(spark, []), benchmark(spark, (1, BENCHMARK_ITEM))
    ).isEmpty()
    assert find_overlaps(
        make_corpus(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark)
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("#######",))
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(short_masks=("#####",))

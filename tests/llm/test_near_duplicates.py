import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quoteloom.llm import jobs, linking
from quoteloom.llm.components import connected_components
from quoteloom.llm.fingerprints import (
    MinHash,
    fingerprint,
    estimate_jaccard,
    similar_documents,
)
from quoteloom.llm.near_duplicates import (
    BitMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from quoteloom.llm.prefix_filter import rare_shingle_buckets
from quoteloom.llm.words import shingle_sets
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    read_dataset_rows,
    drop_null_ids,
    random_text,
    shingles_of,
    replace_words,
    collect_tuples,
)


def brute_force_clusters(rows):
    doc_shingles = {doc_id: shingles_of(text) for doc_id, text in drop_null_ids(rows)}
    inverted_index = defaultdict(set)
    components = {doc_id: {doc_id} for doc_id in doc_shingles}
    for doc_id, shingles in doc_shingles.items():
        for other_id in set().union(*(inverted_index[shingle] for shingle in shingles)):
            if 100 * len(shingles & doc_shingles[other_id]) >= 75 * len(
                shingles | doc_shingles[other_id]
            ):
                merged = components[doc_id] | components[other_id]
                components.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].add(doc_id)
    return sorted(
        (doc_id, len(doc_shingles[doc_id]), min(components[doc_id]))
        for doc_id, _ in drop_null_ids(rows)
    )


def make_near_threshold_rows():
    words = random_text(1, 400, 10**6).split()
    long_text = random_text(2, 60_000)
    return make_edge_case_rows(
        [
            " ".join(words[:44]),
            " ".join(words[:34]).upper(),
            " ".join(words[50:94]),
            " ".join(words[50:83]),
            *(" ".join(words[start : start + 80]) for start in range(100, 300, 10)),
            long_text,
            replace_words(long_text, range(0, 60_000, 100)),
        ]
    )


@pytest.mark.parametrize("search", [find_near_duplicates, similar_documents])
def test_clusters_match_brute_force_on_threshold_transitive_and_edge_cases(
    spark, search
):
    rows = make_near_threshold_rows()
    actual = collect_tuples(
        search(make_corpus(spark, rows)), "doc_id", "n_shingles", "component_id"
    )
    assert actual == brute_force_clusters(rows)
    assert actual[1:5] == [(0, 40, 0), (1, 30, 0), (2, 40, 2), (3, 29, 3)]


@pytest.mark.parametrize("stray_blocks", [1000, 3], ids=["tiled", "regrouped"])
def test_splitting_a_group_preserves_clusters(
    spark, monkeypatch, without_broadcasts, stray_blocks
):
    monkeypatch.setattr(linking, "BLOCK_SHINGLES", 3000)
    monkeypatch.setattr(linking, "STRAY_BLOCKS", stray_blocks)
    base_text = random_text(3, 150)
    rng = random.Random(0)
    edits = (rng.sample(range(150), rng.randint(0, 7)) for _ in range(150))
    rows = [
        (n, replace_words(base_text, positions, f"edit{n}x"))
        for n, positions in enumerate(edits, -40)
    ]
    expected = brute_force_clusters(rows)
    assert 10 < len({component_id for *_, component_id in expected}) < 100
    assert (
        collect_tuples(find_near_duplicates(make_corpus(spark, rows)).drop("kept"))
        == expected
    )


def test_documents_sharing_only_boilerplate_are_not_compared_pairwise(
    spark, monkeypatch
):
    doc_counts, original_links = [], linking._links

    def links_spy(tiles_df, *args):
        doc_counts.append(tiles_df.select("doc_id").distinct().count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(linking, "BLOCK_SHINGLES", 3000)
    monkeypatch.setattr(linking, "STRAY_BLOCKS", 0)
    monkeypatch.setattr(linking, "_links", links_spy)
    rows = [(n, f"{random_text(0, 150)} {random_text(n, 30)}") for n in range(1, 401)]
    rows.append((401, replace_words(rows[6][1], [70])))
    duplicates = collect_tuples(
        find_near_duplicates(make_corpus(spark, rows)).where("NOT kept")
    )
    assert duplicates == [(401, 176, 7, False)]
    assert doc_counts[0] > 390 and max(doc_counts[1:]) < 10


@pytest.mark.parametrize("block_shingles", [10**6, 400], ids=["whole", "regrouped"])
def test_clustering_uses_every_text_of_a_duplicate_id(
    spark, monkeypatch, block_shingles
):
    monkeypatch.setattr(linking, "BLOCK_SHINGLES", block_shingles)
    monkeypatch.setattr(linking, "STRAY_BLOCKS", 0)
    texts = [random_text(seed, 100) for seed in range(8)]
    rows = [
        (1, texts[0]),
        (5, None),
        *((5, text) for text in texts),
        (30, random_text(30, 100)),
    ]
    rows += [(n, replace_words(text, [50])) for n, text in enumerate(texts[1:], 10)]
    actual = collect_tuples(
        find_near_duplicates(make_corpus(spark, rows)), "doc_id", "component_id"
    )
    assert actual == sorted((doc_id, 30 if doc_id == 30 else 1) for doc_id, _ in rows)


def test_similar_texts_share_a_rare_shingle(spark):
    rng = random.Random(1)
    words = random_text(4, 90, 10**6).split()
    starts = [rng.randrange(30) for _ in range(120)]
    rows = [
        (n, " ".join(words[i : i + rng.randint(1, 60)])) for n, i in enumerate(starts)
    ]
    docs_df = make_corpus(spark, rows).select("doc_id", "text")
    buckets = defaultdict(set)
    for bucket, doc_id, _ in rare_shingle_buckets(docs_df, 5, Fraction(3, 4)).collect():
        buckets[doc_id].add(bucket)
    doc_shingles = [shingles_of(text) for _, text in rows]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(doc_shingles)), 2)
        if 4 * len(doc_shingles[a] & doc_shingles[b])
        >= 3 * len(doc_shingles[a] | doc_shingles[b])
    ]
    assert len(similar_pairs) > 100 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )


def test_job_matches_brute_force(spark, data_dirs):
    expected = brute_force_clusters(read_dataset_rows(data_dirs["medium"]))
    actual = collect_tuples(jobs.near_duplicates(spark, data_dirs["medium"]))
    assert actual == [(*row, row[0] == row[2]) for row in expected]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = make_near_threshold_rows()
    docs_df = make_corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduplicated_df, "doc_id") == sorted(
        {(min_id,) for *_, min_id in brute_force_clusters(rows)}
    )


def test_empty_input_has_no_clusters(spark):
    assert find_near_duplicates(make_corpus(spark, [])).isEmpty()
    assert make_corpus(spark, []).select(fingerprint("text")).collect() == []


def test_connected_components_merge_across_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        edges_df = (
            spark.range(300).where("id <> 150").selectExpr("id + 1 AS a", "id AS b")
        )
        actual = collect_tuples(connected_components(edges_df))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == [(node, 0 if node <= 150 else 151) for node in range(301)]


@pytest.mark.parametrize("minhash", [MinHash(), BitMinHash(bits=1), BitMinHash()])
def test_jaccard_estimates_are_unbiased(minhash):
    errors = []
    for seed in range(100):
        texts = [
            random_text(seed, 200),
            replace_words(random_text(seed, 200), range(0, 200, 6 + seed)),
        ]
        sketches = minhash.pack(minhash.signatures(shingle_sets(pa.array(texts), 5)))
        a, b = map(shingles_of, texts)
        (estimate,) = minhash.estimate(sketches[0], sketches[1:])
        assert estimate >= minhash.lowest_estimate(len(a & b) / len(a | b))
        errors.append(estimate - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.06


def test_fingerprints_cover_the_whole_text(spark):
    prefix = random_text(1, 20_000)
    suffix_a = random_text(2, 10_000)
    suffix_b = random_text(3, 10_000)
    overlapping_pair = (f"{prefix} {suffix_a}", f"{prefix} {suffix_b}")
    pairs = [(None, ""), ("A b", "a  B"), overlapping_pair, (suffix_a, suffix_b)]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    estimates = pairs_df.select(
        estimate_jaccard(fingerprint("a"), fingerprint("b"))
    ).collect()
    assert [value for (value,) in estimates] == [1, 1, pytest.approx(0.5, abs=0.15), 0]

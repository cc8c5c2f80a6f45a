"""Run every job on a dataset with nulls in each column, duplicate rows and non-unique IDs.

The credentials and email address in the dataset are fake.
"""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quoteloom.llm import jobs
from tests.llm.corpora import random_text, collect_tuples

PASSAGE = random_text(1, 100)
ITEM = random_text(2, 20)
KEY = "0123456789abcdef"
DOCUMENTS = [
    (1, f"{random_text(3, 300)}!{PASSAGE}"),
    (1, "short"),
    (1, None),
    (2, f"{PASSAGE}?"),
    (3, f"{KEY} kim@example.org"),
    (3, f"so {KEY} {random_text(4, 40)} {ITEM}"),
    (4, "twice"),
    (4, "twice"),
    (None, ITEM),
]
IDS = sorted((doc_id,) for doc_id, _ in DOCUMENTS if doc_id)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    ids, texts = zip(*DOCUMENTS)
    null_strings = pa.nulls(len(ids), pa.string())
    labels = pa.array([0, 0, None, 1], pa.int32())
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": null_strings,
            "source": null_strings,
        },
        "pages": {"page_id": ids, "url": null_strings, "html": texts},
        "benchmark": {"item_id": [7, 7, 7, None], "text": [ITEM, ITEM[:9], None, None]},
        "labels": {"doc_id": [1, 1, 2, None], "quality": labels, "toxic": labels},
    }
    path = tmp_path_factory.mktemp("untidy")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    "job",
    [
        jobs.fingerprints,
        jobs.suffix_tree_scores,
        jobs.personal_data,
        jobs.near_duplicates,
        jobs.toxicity_chain,
    ],
)
def test_outputs_every_row_with_non_null_id(spark, folder, job):
    assert sorted((row.doc_id,) for row in job(spark, folder).collect()) == IDS


def test_removes_repeats_only_from_rows_containing_them(spark, folder):
    actual = collect_tuples(
        jobs.repeated_substrings(spark, folder), "doc_id", "n_bytes", "n_removed"
    )
    texts = [(doc_id, text or "") for doc_id, text in DOCUMENTS if doc_id]
    assert actual == sorted(
        (n, len(text), len(PASSAGE) * (PASSAGE in text)) for n, text in texts
    )


def test_secret_offsets_are_relative_to_their_source_text(spark, folder):
    secrets_df = jobs.secret_ownership(spark, folder).where("n_hex > 0")
    assert collect_tuples(secrets_df, "doc_id", "spans") == [
        (3, "hex:0:16"),
        (3, "hex:3:19"),
    ]


def test_flags_id_when_any_of_its_texts_is_contaminated(spark, folder):
    contaminated_df = jobs.benchmark_contamination(spark, folder).where("contaminated")
    assert collect_tuples(contaminated_df) == [(3, True, 1, 20)] * 2


def test_each_page_id_is_archived_once(spark, folder):
    assert collect_tuples(jobs.warc_captures(spark, folder), "page_id") == sorted(
        set(IDS)
    )


def test_pipeline_packs_each_clean_id_once(spark, folder):
    first_pieces_df = corpus_pipeline.run(spark, folder).where("start = 0")
    assert collect_tuples(first_pieces_df, "doc_id") == [(1,), (2,), (4,)]

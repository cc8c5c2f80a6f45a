import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from quoteloom.llm.jobs import default_tokenizer_file
from quoteloom.llm.relational import store
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    read_dataset_rows,
    drop_null_ids,
    random_text,
    replace_words,
    collect_tuples,
)


def add_char_counts(docs_df):
    return docs_df.selectExpr("bigint(length(text)) AS n_chars", "*")


def run_stages(spark, df, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        df = store(stage(spark, df, data_dir), name)
        yield df


def test_each_stage_affects_only_its_target_rows(spark, data_dirs):
    (item,) = read_dataset_rows(data_dirs["large"], "benchmark", "text")[0]
    # The toxic text and the email address are synthetic.
    rows = make_edge_case_rows(
        [
            random_text(0, 200),
            f"{random_text(1, 50)} stupid idiot",
            replace_words(random_text(0, 200), [100]),
            f"{random_text(3, 50)} {item}",
            "write to kim@example.org",
        ]
    )
    docs_df = add_char_counts(make_corpus(spark, rows))
    *filtered_dfs, pieces_df = run_stages(spark, docs_df, data_dirs["large"])
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)

    non_toxic, deduplicated, decontaminated, redacted = (
        collect_tuples(df, "doc_id", "text") for df in filtered_dfs
    )
    assert non_toxic == sorted(row for row in drop_null_ids(rows) if row[0] != 1)
    assert deduplicated == sorted(
        {row for row in non_toxic if row[0] != 2 and row[1] != "ONE"}
    )
    assert decontaminated == [row for row in deduplicated if row[0] != 3]
    assert dict(redacted) == dict(decontaminated) | {4: "write to <EMAIL>"}
    assert filtered_dfs[-1].where("NOT n_chars <=> length(text)").isEmpty()

    assert {doc_id for (doc_id,) in collect_tuples(pieces_df, "doc_id")} == set(
        dict(decontaminated)
    )
    token_bytes = b"".join(
        ids for _, ids in collect_tuples(pieces_df.where("doc_id = 4"), "start", "ids")
    )
    expected = (
        Tokenizer.from_file(default_tokenizer_file()).encode("write to <EMAIL>").ids
    )
    assert np.frombuffer(token_bytes, "<u4").tolist() == [*expected, 1]


def test_every_stage_handles_empty_input(spark, data_dirs):
    stage_dfs = run_stages(
        spark, add_char_counts(make_corpus(spark, [])), data_dirs["small"]
    )
    assert all(df.isEmpty() for df in stage_dfs)


def test_pipeline_packs_most_documents_without_duplicate_texts(spark, data_dirs):
    texts = dict(read_dataset_rows(data_dirs["small"]))
    pieces_df = corpus_pipeline.run(spark, data_dirs["small"])
    packed_ids = {doc_id for (doc_id,) in collect_tuples(pieces_df, "doc_id")}
    assert (
        0.7 * len(texts)
        < len(packed_ids)
        == len({texts[doc_id] for doc_id in packed_ids})
    )

"""The toxic texts in these tests are synthetic."""

import random

import numpy as np
import pytest

from quoteloom.llm import toxicity
from quoteloom.llm.logistic import fit_logistic, sigmoid
from quoteloom.llm.tables import read_corpus_table
from quoteloom.llm.toxicity import (
    ChainSettings,
    drop_toxic,
    fit_chain,
    fit_category_classifiers,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    drop_null_ids,
    random_text,
    collect_tuples,
)

CATEGORIES = ("insult", "threat", "toxic")
LABELS = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    rng = random.Random(0)
    rows = []
    labels = [(0, None, 0, 0), (None, 1, 1, 1), (9999, 1, 1, 1)]
    for doc_id in range(700):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        toxic_words = rng.choices(
            ["nitwit", "nitwits", "nitwitted", "nitwitty", "Dunce!"], k=is_insult
        )
        toxic_words += rng.choices(["thump", "wallop"], k=is_threat)
        rows.append((doc_id, " ".join([random_text(doc_id, 30), *toxic_words])))
        labels.append(
            (doc_id, int(is_insult), int(is_threat), int(is_insult or is_threat))
        )
    labels = spark.createDataFrame([*labels, labels[-1]], LABELS)
    return fit_chain(
        make_corpus(spark, [*rows, *rows[:5]]), labels, CATEGORIES, ChainSettings(600)
    )


def test_chain_distinguishes_categories_and_feeds_final_classifier(spark, chain):
    rows = [(1, "such NITWITTERY"), (2, "i will thump you"), (3, "good day")]
    predictions = collect_tuples(chain.classify(make_corpus(spark, rows)))
    assert [[value > 0.5 for value in row[1:]] for row in predictions] == [
        [True, False, True, True],
        [False, True, True, True],
        [False, False, False, False],
    ]
    assert (chain.links[-1].weights[-2:] > 2).all()


def test_drops_long_text_with_trailing_insult_and_keeps_edge_cases(spark, chain):
    rows = make_edge_case_rows(
        [random_text(1, 60_000), f"{random_text(1, 60_000)} nitwit"]
    )
    documents = make_corpus(spark, rows)
    filtered_df = drop_toxic(documents, chain)
    assert filtered_df.dtypes == documents.dtypes
    assert collect_tuples(filtered_df, "doc_id", "text") == sorted(
        row for row in drop_null_ids(rows) if row[0] != 1
    )
    assert chain.classify(make_corpus(spark, [])).isEmpty()


def test_downstream_models_are_trained_on_out_of_fold_predictions(monkeypatch):
    upstream_predictions = []

    def fit_logistic_spy(features, targets, l1):
        upstream_predictions.append(features[1])
        return fit_logistic(features, targets, l1)

    monkeypatch.setattr(toxicity, "fit_logistic", fit_logistic_spy)
    one_hot_terms = np.eye(60, dtype=bool)
    labels = np.arange(120).reshape(2, 60).T % 2
    first_classifier, _ = fit_category_classifiers(
        one_hot_terms, labels, np.arange(60) % 3, l1=0.0
    )
    in_sample_predictions = first_classifier.predict(one_hot_terms, np.empty((60, 0)))
    assert np.abs(in_sample_predictions - labels[:, 0]).max() < 0.1
    assert upstream_predictions[-1] == pytest.approx(np.full((60, 1), 0.5), abs=0.05)


def test_logistic_regression_recovers_sparse_weights():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) < 0.3
    labels = rng.random(20_000) < sigmoid(features @ [2.0, 0, -1, 0] - 1)
    bias, weights = fit_logistic([features], labels, l1=80)
    assert [bias, *weights] == pytest.approx([-1, 2, 0, -1, 0], abs=0.2)
    assert weights[1] == weights[3] == 0


def test_held_out_accuracy_on_labelled_corpus(spark, data_dirs):
    documents = read_corpus_table(spark, data_dirs["large"], "documents")
    labels = read_corpus_table(spark, data_dirs["large"], "labels")
    labels = labels.selectExpr("*", "1 - quality AS junk")
    model = fit_chain(documents, labels.where("doc_id % 3 > 0"), ("junk", "toxic"))
    held_out = (
        model.classify(documents)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    assert held_out.rejected[held_out.toxic == 1].mean() > 0.8
    assert held_out.rejected[held_out.toxic == 0].mean() < 0.005
    assert ((held_out.p_junk > 0.5) == held_out.junk).mean() > 0.9


def test_chain_fit_without_labels_rejects_no_documents(spark):
    documents = make_corpus(spark, [(1, "nitwit")])
    untrained_chain = fit_chain(
        documents, spark.createDataFrame([], LABELS), CATEGORIES
    )
    assert collect_tuples(untrained_chain.classify(documents)) == [
        (1, 0.5, 0.5, 0.5, False)
    ]

"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a sparse logistic regression model whose features are a text's terms and the
predicted probabilities of the preceding categories. Later models are trained on out-of-fold
probabilities, so their weights reflect how reliable those predictions are on unseen text. Term
features are binary, so an insult has the same weight regardless of text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.arrays import Batches, RaggedArray, iter_text_blocks
from quoteloom.llm.logistic import fit_logistic, sigmoid
from quoteloom.llm.relational import (
    join_lookup,
    bounded_sample,
    deduplicate_by_key,
    store,
    exclude_documents,
)
from quoteloom.llm.tables import select_keyed_texts
from quoteloom.llm.words import (
    ALPHANUMERIC,
    PUNCTUATION,
    hash_spans,
    locate_words,
    word_hashes,
)
from quoteloom.runtime import short_lived_scratch

_STEM_BYTES = range(4, 9)


@dataclass(frozen=True)
class ChainSettings:
    """Hyperparameters for fitting the chain on at most ``sample_rows`` labelled documents.

    Feature selection keeps the top ``terms_per_category`` terms for each category, among those with
    a log-likelihood ratio of at least ``min_evidence``. ``l1`` is the L1 regularization strength.
    """

    sample_rows: int = 40_000
    terms_per_category: int = 1024
    min_evidence: float = 6.0
    folds: int = 3
    l1: float = 0.1


def _extract_terms(texts: pa.Array) -> list[RaggedArray]:
    """Return hashes of each text's lowercased words, prefix stems and punctuation runs."""
    buffer, starts, sizes = locate_words(pc.utf8_lower(texts), ALPHANUMERIC)
    terms = [RaggedArray(hash_spans(buffer, starts.values, sizes), starts.bounds)]
    for stem_size in _STEM_BYTES:
        stem_starts = starts.where(sizes >= stem_size)
        stems = ~hash_spans(
            buffer, stem_starts.values, np.full(len(stem_starts.values), stem_size)
        )
        terms.append(RaggedArray(stems, stem_starts.bounds))
    return [*terms, word_hashes(texts, PUNCTUATION)]


def _build_presence_matrix(texts: pa.Array, vocabulary: pd.Index) -> np.ndarray:
    features = np.zeros((len(texts), len(vocabulary)), bool)
    for terms in _extract_terms(texts):
        columns = vocabulary.get_indexer(terms.values.view(np.int64))
        matches = np.flatnonzero(columns >= 0)
        features[terms.row_of(matches), columns[matches]] = True
    return features


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic model for one category. ``weights`` covers the terms, then preceding categories."""

    bias: float
    weights: np.ndarray

    def predict(self, features: np.ndarray, previous_probs: np.ndarray) -> np.ndarray:
        rows, terms = np.nonzero(features)
        term_scores = np.bincount(rows, self.weights[terms], len(features))
        return sigmoid(
            self.bias + term_scores + previous_probs @ self.weights[features.shape[1] :]
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain, with one classifier per category in ``links`` and a hashed ``vocabulary``."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[CategoryClassifier, ...]

    def _predict(self, batches: Batches) -> Batches:
        vocabulary = pd.Index(self.vocabulary)
        column_names = ["doc_id", *(f"p_{category}" for category in self.categories)]
        for block in iter_text_blocks(batches):
            features = _build_presence_matrix(block["text"], vocabulary)
            probs = np.empty((len(block), 0))
            for classifier in self.links:
                probs = np.column_stack([probs, classifier.predict(features, probs)])
            yield pa.record_batch([block["doc_id"], *probs.T], column_names)

    def classify(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, one ``p_<category>`` column per category, and a ``rejected`` flag.

        A row is rejected if the last category's probability is strictly greater than ``threshold``.
        Null or empty texts have no terms, so their predictions derive from the model biases.
        Duplicate rows get the same prediction, long texts are not truncated, and empty input
        returns an empty DataFrame. Other columns are ignored.
        """
        prob_cols = [f"`p_{category}`" for category in self.categories]
        schema = ", ".join(
            ["doc_id long", *(f"{column} double" for column in prob_cols)]
        )
        scored = select_keyed_texts(documents).mapInArrow(self._predict, schema)
        return scored.withColumn("rejected", F.col(prob_cols[-1]) > threshold)


def _extract_term_sets(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        terms_per_text = zip(*_extract_terms(block["text"]))
        term_sets = [
            pd.unique(np.concatenate(terms)).view(np.int64) for terms in terms_per_text
        ]
        yield pa.record_batch({"labels": block["labels"], "terms": pa.array(term_sets)})


def _log_likelihood_ratio(
    positives: Column, documents: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of a term's positive rate, null unless above ``base_rate``."""

    def contribution(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (documents * expected_rate))
        ).otherwise(0.0)

    return F.when(
        positives > base_rate * documents,
        contribution(positives, base_rate)
        + contribution(documents - positives, 1 - base_rate),
    )


def _select_terms(
    sample: DataFrame, num_categories: int, settings: ChainSettings
) -> np.ndarray:
    label_cols = [F.col("labels")[i] for i in range(num_categories)]
    counts = (
        sample.mapInArrow(_extract_term_sets, "labels array<int>, terms array<long>")
        .select("labels", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("documents"),
            F.array(*map(F.sum, label_cols)).alias("hits"),
        )
    )
    counts = store(counts.where("documents > 1"), "terms")
    selected_terms = set()
    for i, base_rate in enumerate(sample.select(*map(F.avg, label_cols)).first()):
        llr = _log_likelihood_ratio(
            F.col("hits")[i], F.col("documents"), base_rate or 0.0
        )
        ranked_terms = counts.where(llr >= settings.min_evidence).orderBy(
            llr.desc(), "term"
        )
        selected_terms.update(
            row.term for row in ranked_terms.take(settings.terms_per_category)
        )
    return np.array(sorted(selected_terms), np.int64)


def _pack_feature_bits(batches: Batches, vocabulary: np.ndarray) -> Batches:
    index = pd.Index(vocabulary)
    for block in iter_text_blocks(batches):
        bits = [
            row.tobytes()
            for row in np.packbits(_build_presence_matrix(block["text"], index), axis=1)
        ]
        yield block.drop_columns("text").append_column(
            "bits", pa.array(bits, pa.binary())
        )


def fit_category_classifiers(
    features: np.ndarray, labels: np.ndarray, folds: np.ndarray, l1: float
) -> tuple[CategoryClassifier, ...]:
    """Fit one model per ``labels`` column, using earlier out-of-fold predictions as features."""
    classifiers = []
    previous_probs = np.empty((len(labels), 0))
    for target in labels.T:
        classifiers.append(
            CategoryClassifier(*fit_logistic([features, previous_probs], target, l1))
        )
        if len(classifiers) < labels.shape[1]:
            oof_probs = np.empty(len(target))
            for holdout in (folds == fold for fold in np.unique(folds)):
                fold_model = CategoryClassifier(
                    *fit_logistic(
                        [features[~holdout], previous_probs[~holdout]],
                        target[~holdout],
                        l1,
                    )
                )
                oof_probs[holdout] = fold_model.predict(
                    features[holdout], previous_probs[holdout]
                )
            previous_probs = np.column_stack([previous_probs, oof_probs])
    return tuple(classifiers)


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ToxicityChain:
    """Fit a chain on full texts to predict the binary ``categories`` of ``labels``, in that order.

    Label rows with a null category or no matching document are dropped. Conflicting duplicate
    labels resolve to 1. With no valid labels, every probability is 0.5 and nothing is rejected.
    """
    texts = select_keyed_texts(documents)
    label_array = F.array(
        *(F.max(F.col(name).cast("int")) for name in categories)
    ).alias("labels")
    valid_labels = (
        labels.dropna(subset=list(categories)).groupBy("doc_id").agg(label_array)
    )
    with short_lived_scratch(documents.sparkSession):
        sampled_labels = bounded_sample(
            valid_labels.join(texts, "doc_id", "left_semi"), settings.sample_rows
        )
        sample = deduplicate_by_key(
            store(join_lookup(texts, sampled_labels, "doc_id"), "sample"), "doc_id"
        )
        vocabulary = _select_terms(sample, len(categories), settings)
        # Assign duplicate texts to the same fold to prevent leakage into out-of-fold predictions.
        examples = sample.withColumn(
            "fold", F.pmod(F.hash("text"), F.lit(settings.folds))
        )
        examples = examples.mapInArrow(
            partial(_pack_feature_bits, vocabulary=vocabulary),
            "doc_id long, labels array<int>, fold int, bits binary",
        )
        examples = examples.toArrow().sort_by("doc_id").to_pydict()

    num_rows = len(examples["doc_id"])
    num_terms = len(vocabulary)
    bits = np.frombuffer(b"".join(examples["bits"]), np.uint8).reshape(
        num_rows, -(-num_terms // 8)
    )
    features = np.unpackbits(bits, axis=1, count=num_terms).view(bool)
    targets = np.array(examples["labels"]).reshape(num_rows, len(categories))
    classifiers = fit_category_classifiers(
        features, targets, np.array(examples["fold"]), settings.l1
    )
    return ToxicityChain(tuple(categories), vocabulary, classifiers)


def drop_toxic(
    documents: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out documents rejected by the classifier chain, preserving all columns."""
    return exclude_documents(
        documents, chain.classify(documents, threshold).where("rejected")
    )

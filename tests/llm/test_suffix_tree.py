import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from quoteloom.llm import jobs, suffix_tree
from quoteloom.llm.suffix_tree import TreeSettings, fit_suffix_tree
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    read_dataset_rows,
    drop_null_ids,
    random_text,
    collect_tuples,
    tokenize,
)

END = " "


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree language model."""

    def __init__(self, texts, settings):
        self.settings, self.counts = settings, Counter()
        for tokens in ((END, *tokenize(text), END) for text in texts):
            for end in range(2, len(tokens) + 1):
                min_start = max(end - settings.max_depth - 1, 0)
                self.counts.update(tokens[start:end] for start in range(min_start, end))
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + len(unigram_counts) + 1
        self.listed = defaultdict(dict)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= settings.min_count:
                self.listed[ngram[:-1]][ngram[-1]] = count
        self.backoff = {context: self.leftover(context) for context in self.listed}
        divergent_contexts = filter(self.diverges, self.listed)
        self.retained = {
            context[i:] for context in divergent_contexts for i in range(len(context))
        }

    def own(self, context, token):
        if not context:
            return (self.counts[token,] + 1) / self.total
        return (self.listed[context][token] - self.settings.discount) / self.counts[
            context
        ]

    def leftover(self, context):
        context_mass, parent_mass = (
            sum(self.own(suffix, token) for token in self.listed[context])
            for suffix in (context, context[1:])
        )
        return (1 - context_mass) / (1 - parent_mass)

    def diverges(self, context):
        continuations = self.listed[context]
        gain = (self.counts[context] - sum(continuations.values())) * math.log(
            self.backoff[context]
        )
        for token, count in continuations.items():
            gain += count * math.log(
                self.own(context, token) / self.own(context[1:], token)
            )
        return gain > self.settings.penalty * len(continuations)

    def probability(self, context, token):
        if context and context not in self.retained:
            return self.probability(context[1:], token)
        if not context or token in self.listed[context]:
            return self.own(context, token)
        return self.backoff[context] * self.probability(context[1:], token)

    def score(self, text):
        tokens = (END, *tokenize(text), END)
        depth = self.settings.max_depth
        steps = [
            (tokens[max(i - depth, 0) : i], tokens[i]) for i in range(1, len(tokens))
        ]
        return (
            len(steps),
            sum(self.counts[token,] > 0 for _, token in steps),
            pytest.approx(sum(math.log10(self.own((), token)) for _, token in steps)),
            pytest.approx(sum(math.log10(self.probability(*step)) for step in steps)),
        )


def generate_phrases(seed, count):
    """Generate text in which the word after "then the" depends on the word before that phrase."""
    rng = random.Random(seed)
    phrases = [
        "Rain then the flood",
        "sun then the drought",
        random_text(seed, 2),
        "the",
    ]
    return " ".join(rng.choice(phrases) for _ in range(count))


@pytest.mark.parametrize(
    "plan",
    [
        {},
        {"HEAD_SHARE": 1e-3, "CROWDED_SHARE": 1e-2},
        {"HEAD_SHARE": 2, "CROWDED_SHARE": 2, "MAX_FILTER_CELLS": 2},
    ],
    ids=["broadcast", "mixed", "joined"],
)
def test_scores_match_reference_on_edge_cases(
    spark, monkeypatch, without_broadcasts, plan
):
    for name, value in plan.items():
        monkeypatch.setattr(suffix_tree, name, value)
    rows = make_edge_case_rows(
        [
            *(generate_phrases(seed, seed % 20) for seed in range(1, 200)),
            generate_phrases(0, 20_000),
        ]
    )
    settings = TreeSettings(min_count=3)
    model = fit_suffix_tree(make_corpus(spark, rows[50:]), settings)
    reference = ReferenceSuffixTree(
        [text for _, text in drop_null_ids(rows[50:])], settings
    )
    assert ("rain", "then", "the") in reference.retained
    assert ("flood", "rain") in reference.listed.keys() - reference.retained
    assert model.weights.where("retained").count() == len(reference.retained)
    expected = [
        (doc_id, *reference.score(text)) for doc_id, text in sorted(drop_null_ids(rows))
    ]
    assert collect_tuples(model.score(make_corpus(spark, rows))) == expected


def test_learns_rare_continuation_among_millions_of_tokens(spark):
    texts = ["salt pepper"] * 3 + ["a " * 100_000] * 40
    model = fit_suffix_tree(make_corpus(spark, enumerate(texts)))
    assert model.train_tokens > 4_000_000
    (row,) = model.score(make_corpus(spark, [(1, "salt pepper")])).collect()
    assert row.score == pytest.approx(math.log10(2.25 / 43 * 2.25 / 3 * 2.25 / 3))


def test_reference_probabilities_sum_to_one_in_every_context():
    reference = ReferenceSuffixTree(
        [generate_phrases(seed, 12) for seed in range(100)], TreeSettings()
    )
    tokens = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + ["unseen"]
    for context in reference.retained:
        assert sum(
            reference.probability(context, token) for token in tokens
        ) == pytest.approx(1)


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, data_dirs):
    rows = sorted(read_dataset_rows(data_dirs["medium"]))
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows
    }
    reference = ReferenceSuffixTree(
        [text for doc_id, text in rows if not is_held_out[doc_id]], TreeSettings()
    )
    results = sorted(jobs.suffix_tree_scores(spark, data_dirs["medium"]).collect())
    assert [(row.doc_id, row.held_out) for row in results] == list(is_held_out.items())
    assert {row.train_tokens for row in results} == {reference.tokens}
    scores = [(row.n_tokens, row.n_known, row.base_score, row.score) for row in results]
    assert scores == [reference.score(text) for _, text in rows]
    assert sum(row.score - row.base_score for row in results if row.held_out) > 0


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_suffix_tree(make_corpus(spark, []))
    assert collect_tuples(model.score(make_corpus(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(make_corpus(spark, [])).isEmpty()

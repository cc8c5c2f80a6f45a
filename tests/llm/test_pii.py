"""Tests for PII detection and redaction. All addresses and numbers are fake."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm import jobs
from quoteloom.llm.pii.boosting import fit_trees, log_odds
from quoteloom.llm.pii.candidates import KINDS, find_strict_spans
from quoteloom.llm.pii.detector import fit_detector, find_threshold_for_precision
from quoteloom.llm.pii.examples import generate_synthetic_examples, make_example
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    read_dataset_rows,
    drop_null_ids,
    random_text,
    collect_tuples,
)


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda card: 16 <= len(extract_digits(card)) <= 19 and passes_luhn(card),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    docs_df = make_corpus(
        spark, make_edge_case_rows(random_text(n, 40) for n in range(50))
    )
    return fit_detector(generate_synthetic_examples(docs_df))


FRAGMENTS = [
    *"@.-+_ (é",
    *"a@b.c ab 0 255 256 1.2 0001. 4111111111111111".split(),
    "+49 30",
]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_strict_spans(text) == reference_pii_spans(text)


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (2000, 4), np.uint8)
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 6)
    trees = fit_trees(features[:1500], labels[:1500], count=10, depth=3)
    assert ((log_odds(trees, features[1500:]) > 0) == labels[1500:]).all()


def test_threshold_increases_until_target_precision_is_met():
    probabilities = np.array([0.2, 0.6, 0.7, 0.9])
    labels = np.array([1, 0, 1, 1])
    assert find_threshold_for_precision(probabilities, labels, 0.6) == 0.5
    assert find_threshold_for_precision(probabilities, labels, 0.9) == 0.7
    assert find_threshold_for_precision(probabilities, 1 - labels, 0.9) == np.inf


def test_detector_has_high_precision_and_recall_on_held_out_examples(spark, detector):
    examples = {
        seed: make_example(random_text(seed, 30), seed)
        for seed in range(10_000, 10_600)
    }
    docs_df = make_corpus(spark, [(seed, text) for seed, (text, _) in examples.items()])
    findings = detector.find(docs_df).selectExpr("doc_id", "inline(findings)").collect()
    true_spans = {
        (seed, *span) for seed, (_, spans) in examples.items() for span in spans
    }
    model_spans = {tuple(row[:4]) for row in findings if not row.base}
    assert len(model_spans & true_spans) > 0.97 * len(model_spans) > 500
    assert len(true_spans & {tuple(row[:4]) for row in findings}) > 0.95 * len(
        true_spans
    )


def test_redaction_masks_only_pii(spark, detector):
    cases = {
        "😀 mail jo.doe@example.org or 10.0.0.1.": "😀 mail <EMAIL> or <IP>.",
        "write to kim [at] example [dot] org today": "write to <EMAIL> today",
        "for maría.l@example.org only": "for <EMAIL> only",
        "please call 2025550143 soon": "please call <PHONE> soon",
        "your order 2025550143 is late": None,
        "we are on (202) 555-0143 all day": "we are on <PHONE> all day",
        "paid by 3782 822463 10005 today": "paid by <CARD> today",
        "on 2021-03-04 12:30:45 it cost 1 250 000, Version 2.0.": None,
        f"{'a' * 300_000} 1 a@example.org": f"{'a' * 300_000} 1 <EMAIL>",
        "7" * 300_000: None,
    }
    rows = make_edge_case_rows(cases)
    docs_df = make_corpus(spark, rows)
    redacted_df = detector.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = sorted(
        (doc_id, cases.get(text) or text) for doc_id, text in drop_null_ids(rows)
    )
    assert collect_tuples(redacted_df, "doc_id", "text") == expected
    flagged = [
        (doc_id, bool(findings))
        for doc_id, findings in collect_tuples(detector.find(docs_df))
    ]
    assert flagged == sorted(
        (doc_id, bool(cases.get(text))) for doc_id, text in drop_null_ids(rows)
    )


def test_job_reports_strict_matches_and_does_not_flag_clean_documents(spark, data_dirs):
    texts = dict(read_dataset_rows(data_dirs["medium"]))
    actual = jobs.personal_data(spark, data_dirs["medium"]).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = reference_pii_spans(texts[row.doc_id])
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert set(expected) <= set(row.spans.split(",")) and bool(expected) == bool(
            row.spans
        )


def test_untrained_detector_finds_only_strict_matches(spark):
    untrained = fit_detector(
        generate_synthetic_examples(make_corpus(spark, []), count=0)
    )
    assert untrained.find(make_corpus(spark, [])).isEmpty()
    redacted_df = untrained.redact(
        make_corpus(spark, [(1, "a@example.org (202) 555-0143")])
    )
    assert redacted_df.first().text == "<EMAIL> (202) 555-0143"

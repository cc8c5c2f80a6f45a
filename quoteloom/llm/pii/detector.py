"""PII detection and redaction using gradient-boosted trees and calibrated thresholds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.arrays import Batches, iter_text_blocks
from quoteloom.llm.logistic import fit_logistic, sigmoid
from quoteloom.llm.pii.boosting import Tree, fit_trees, log_odds
from quoteloom.llm.pii.candidates import (
    KINDS,
    TRIGGER_PATTERN,
    Span,
    features,
    generate_candidate_spans,
    find_strict_spans,
)
from quoteloom.llm.relational import bounded_sample, store
from quoteloom.llm.tables import drop_null_keys, select_keyed_texts
from quoteloom.runtime import repartition_across_cores

_SCORING_BATCH_SIZE = 20_000
_BLOCK_BYTES = 1 << 21
_FINDINGS_DDL = (
    "array<struct<kind string, start long, end long, base boolean, probability double>>"
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
            "probability": pa.float64(),
        }
    )
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool
    probability: float


@dataclass(frozen=True)
class DetectorSettings:
    """Training settings for the PII detector.

    Training uses at most ``sample_spans`` candidate spans from the annotated texts, with a third
    of the texts held out for calibration. Each kind's threshold is the lowest probability of at
    least 0.5 that achieves ``precision`` on the held-out set.
    """

    sample_spans: int = 50_000
    trees: int = 50
    depth: int = 5
    precision: float = 0.99


def _feature_matrix(rows: Sequence[Sequence[float]]) -> np.ndarray:
    return np.array(rows).clip(max=255).astype(np.uint8)


def _select_findings(text: str, accepted: list[Finding]) -> list[Finding]:
    """Select all strict matches, then add non-overlapping accepted spans by descending probability.

    Strict matching truncates email addresses at non-ASCII letters, so an email span may overlap
    and extend an existing match.
    """
    selected = [
        Finding(*span, base=True, probability=1.0) for span in find_strict_spans(text)
    ]
    covered = np.zeros(len(text), bool)
    for finding in selected:
        covered[finding.start : finding.end] = True
    for finding in sorted(
        accepted, key=lambda span: (-span.probability, span.start, -span.end)
    ):
        overlap = covered[finding.start : finding.end]
        if not (overlap.all() if finding.kind == "email" else overlap.any()):
            overlap[:] = True
            selected.append(finding)
    return sorted(
        selected, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _mask_findings(text: str, findings: list[Finding]) -> str:
    parts, position = [], 0
    for finding in sorted(findings, key=lambda span: (span.start, -span.end)):
        if finding.start >= position:
            parts += [text[position : finding.start], f"<{finding.kind.upper()}>"]
        position = max(position, finding.end)
    return "".join([*parts, text[position:]])


@dataclass(frozen=True)
class Detector:
    """Boosted ``trees`` calibrated by ``bias`` and ``slope``, with ``thresholds`` per PII kind."""

    trees: tuple[Tree, ...]
    bias: float
    slope: float
    thresholds: dict[str, float]

    def find(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and its ``findings``, sorted by kind and start offset.

        Each finding has a ``kind``, ``start`` and ``end`` offsets in code points, and a
        ``probability``. Strict-format matches are flagged as ``base`` and always included. Ties
        between overlapping candidates go to the leftmost span, then the longest. Null or empty
        texts have no findings, and long texts are not truncated. Duplicate rows get identical
        results, and empty input produces empty output. Other columns are ignored.
        """

        def find_spans(batches: Batches) -> Batches:
            for block in iter_text_blocks(batches, _BLOCK_BYTES):
                findings = [[]] * len(block)
                for row, _, row_findings in self._findings(block["text"]):
                    findings[row] = row_findings
                findings = pa.array(findings, _FINDINGS_ARROW_TYPE)
                yield pa.record_batch({"doc_id": block["doc_id"], "findings": findings})

        return select_keyed_texts(documents).mapInArrow(
            find_spans, f"doc_id long, findings {_FINDINGS_DDL}"
        )

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each finding in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

        Overlapping findings share one placeholder. If an ``n_chars`` column is present, it is
        recomputed for redacted rows. All other values, including null texts, are unchanged.
        """

        def redact_batches(batches: Batches) -> Batches:
            for block in iter_text_blocks(batches, _BLOCK_BYTES):
                is_redacted = np.zeros(len(block), bool)
                redacted = []
                for row, text, findings in self._findings(block["text"]):
                    is_redacted[row] = True
                    redacted.append(_mask_findings(text, findings))
                for name, values in {
                    "text": redacted,
                    "n_chars": [*map(len, redacted)],
                }.items():
                    if (column_index := block.schema.get_field_index(name)) >= 0:
                        updates = pa.array(values, block[column_index].type)
                        column = pc.replace_with_mask(
                            block[column_index], is_redacted, updates
                        )
                        block = block.set_column(column_index, name, column)
                yield block

        return drop_null_keys(documents).mapInArrow(redact_batches, documents.schema)

    def _findings(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Finding]]]:
        has_trigger = pc.match_substring_regex(texts, TRIGGER_PATTERN).fill_null(False)
        text_by_row = dict(
            zip(np.flatnonzero(has_trigger), texts.filter(has_trigger).to_pylist())
        )
        accepted = {row: [] for row in text_by_row}
        candidates = (
            (row, span)
            for row, text in text_by_row.items()
            for span in generate_candidate_spans(text)
        )
        for batch in batched(candidates, _SCORING_BATCH_SIZE):
            feature_rows = _feature_matrix(
                [features(text_by_row[row], span) for row, span in batch]
            )
            logits = self.bias + self.slope * log_odds(self.trees, feature_rows)
            for (row, span), probability in zip(batch, sigmoid(logits).tolist()):
                if probability >= self.thresholds[span.kind]:
                    accepted[row].append(
                        Finding(*span, base=False, probability=probability)
                    )
        for row, text in text_by_row.items():
            if findings := _select_findings(text, accepted[row]):
                yield row, text, findings


def _label_candidates(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches):
        rows = []
        for example in block.to_pylist():
            true_spans = {Span(**span) for span in example["spans"] or () if span}
            for span in generate_candidate_spans(example["text"]):
                feature_vector = [*map(int, features(example["text"], span))]
                rows.append(
                    (example["doc_id"], *span, span in true_spans, feature_vector)
                )
        if rows:
            column_names = ["example", *Span._fields, "truth", "features"]
            yield pa.record_batch([*map(pa.array, zip(*rows))], column_names)


def find_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that achieves ``precision``, or infinity if none does."""
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return float(threshold)
    return np.inf


def fit_detector(
    annotated: DataFrame, settings: DetectorSettings = DetectorSettings()
) -> Detector:
    """Train on ``doc_id``, ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    If there is not enough training data, the detector reports only strict-format matches.
    """
    candidates = repartition_across_cores(
        select_keyed_texts(annotated, "spans")
    ).mapInArrow(
        _label_candidates,
        "example long, kind string, start long, end long, truth boolean, features array<long>",
    )
    candidates = candidates.withColumn(
        "doc_id", F.xxhash64("example", "kind", "start", "end")
    )
    sample = bounded_sample(
        store(candidates, "proposals"), settings.sample_spans
    ).selectExpr("kind", "truth", "features", "pmod(hash(example), 3) = 0 AS held_out")
    kinds, labels, feature_rows, held_out = map(
        np.array, sample.toArrow().to_pydict().values()
    )
    if held_out.all() or not held_out.any():
        return Detector((), 0.0, 0.0, dict.fromkeys(KINDS, np.inf))

    feature_rows = _feature_matrix(feature_rows)
    trees = fit_trees(
        feature_rows[~held_out], labels[~held_out], settings.trees, settings.depth
    )
    kinds, labels = kinds[held_out], labels[held_out]
    margins = log_odds(trees, feature_rows[held_out])
    bias, (slope,) = fit_logistic([margins[:, None]], labels)
    calibrated = sigmoid(bias + slope * margins)
    thresholds = {
        kind: find_threshold_for_precision(
            calibrated[kinds == kind], labels[kinds == kind], settings.precision
        )
        for kind in KINDS
    }
    return Detector(trees, bias, slope, thresholds)

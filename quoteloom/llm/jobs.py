"""Jobs that run each operator on the tables in a data directory and return a compact report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.decontamination import flag_contamination
from quoteloom.llm.fingerprints import fingerprint
from quoteloom.llm.near_duplicates import find_near_duplicates
from quoteloom.llm.packing import pack
from quoteloom.llm.pii.candidates import KINDS
from quoteloom.llm.pii.detector import fit_detector
from quoteloom.llm.pii.examples import generate_synthetic_examples
from quoteloom.llm.repeats import remove_repeats
from quoteloom.llm.secret_scan import RULES, scan_secrets
from quoteloom.llm.suffix_tree import fit_suffix_tree
from quoteloom.llm.tables import select_keyed_texts, read_corpus_table
from quoteloom.llm.toxicity import ToxicityChain, fit_chain
from quoteloom.llm.warc.captures import resolve_archived_pages, assemble_captures
from quoteloom.llm.warc.reader import read_records
from quoteloom.llm.warc.writer import write_archives
from quoteloom.runtime import scratch_folder


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fit_chain_from_labels(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Fit a classifier chain on the labels table: first ``junk`` (low quality), then ``toxic``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "junk", 1 - F.col("quality")
    )
    return fit_chain(documents, labels, ("junk", "toxic"))


def _span_summary(kinds: list[str]) -> list[Column]:
    """Return per-kind counts and a hash of base findings, plus all spans as ``kind:start:end``."""

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_by_kind(kind: str) -> Column:
        return F.size(
            F.filter(base_findings, lambda finding: finding["kind"] == kind)
        ).cast("long")

    base_findings = F.filter("findings", lambda finding: finding["base"])
    return [
        *(count_by_kind(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    ]


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MinHash fingerprint of each document."""
    documents = select_keyed_texts(read_corpus_table(spark, data_dir, "documents"))
    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a suffix tree with a 1/7 holdout and compute every document's log10 probability."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = fit_suffix_tree(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 400-byte substrings, and hash the rest.

    The last two columns measure passages of over 50 words shared with another document,
    whether or not they are long enough to be removed.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_repeats(documents, passage_words=51).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (total, span) -> total + span.end - span.start) AS n_shared_bytes",
        "bigint(size(passages)) AS n_shared_passages",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token training sequences and report each piece's position."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = pack(documents, tokenizer_file or default_tokenizer_file())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document: email and IP addresses, card numbers and phone numbers."""
    documents = read_corpus_table(spark, data_dir, "documents")
    detector = fit_detector(generate_synthetic_examples(documents))
    return detector.find(documents).select("doc_id", *_span_summary(list(KINDS)))


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, counting likely live ones and widely copied examples."""

    def count_by_verdict(verdict: str) -> Column:
        findings = F.filter("findings", lambda finding: finding["verdict"] == verdict)
        return F.size(findings).cast("long").alias(f"n_{verdict}")

    summary_cols = _span_summary([rule.kind for rule in RULES if rule.base])
    scan_results = scan_secrets(read_corpus_table(spark, data_dir, "documents"))
    return scan_results.select(
        "doc_id", *summary_cols, count_by_verdict("live"), count_by_verdict("example")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing some word substitutions."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate clusters and flag the one to keep in each."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def toxicity_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and whether it is rejected."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return fit_chain_from_labels(spark, data_dir).classify(documents)


def warc_captures(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and report each page's capture."""
    archive_dir = output_dir or scratch_folder(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return resolve_archived_pages(
        assemble_captures(read_records(spark, archive_dir, payloads=False))
    )


JOBS = (
    fingerprints,
    suffix_tree_scores,
    repeated_substrings,
    packed_pieces,
    personal_data,
    secret_ownership,
    benchmark_contamination,
    near_duplicates,
    toxicity_chain,
    warc_captures,
)

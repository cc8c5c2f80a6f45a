"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema. Rows without a ``doc_id`` are dropped, null
and empty texts pass through and are packed as an end-of-text token, and the second stage
deduplicates repeated rows. Long texts are evaluated without truncation. Extra columns pass through
unchanged, regardless of their names or null values. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.decontamination import drop_contaminated
from quoteloom.llm.jobs import default_tokenizer_file, fit_chain_from_labels
from quoteloom.llm.near_duplicates import drop_near_duplicates
from quoteloom.llm.packing import pack
from quoteloom.llm.pii.detector import fit_detector
from quoteloom.llm.pii.examples import generate_synthetic_examples
from quoteloom.llm.relational import materialize_result
from quoteloom.llm.tables import read_corpus_table
from quoteloom.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, fit_chain_from_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with entity-type placeholders and recompute ``n_chars``."""
    return fit_detector(generate_synthetic_examples(docs)).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return pack(docs, default_tokenizer_file()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    Each intermediate table is deleted as soon as the next one is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream, (name, stage) = stages
        return materialize_result(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir), name
        )

    return run_stages(STAGES)

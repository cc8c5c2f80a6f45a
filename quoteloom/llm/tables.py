"""Corpus tables, each read from ``<data_dir>/<name>.parquet`` with an explicit schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def drop_null_keys(df: DataFrame, key: str = "doc_id") -> DataFrame:
    return df.where(F.col(key).isNotNull())


def text_version() -> Column:
    """Return a content hash that distinguishes rows with the same ID but different text."""
    return F.hash("text").cast("long").alias("version")


def select_keyed_texts(
    df: DataFrame, *extra_cols: Column | str, key: str = "doc_id"
) -> DataFrame:
    """Drop null keys, then select the key, the text (empty if null) and ``extra_cols``."""
    return drop_null_keys(df, key).select(
        F.col(key).cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )

"""Streaming jobs that process all available feed data and return the table they maintain.

When rerun with the same ``output_dir``, a job resumes and processes only new files.
Results don't depend on tick order or micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators.activity import quoted_days
from quoteloom.operators.cleaning import standardize
from quoteloom.plans.inputs import (
    read_archived_ticks,
    resolve_output_dir,
    read_watch_list,
)
from quoteloom.sources.tables import table_path
from quoteloom.streaming import cleaned, raw
from quoteloom.streaming.consumer import Consumer, read_feed_stream


def _catch_up(consumer: Consumer, data_dir: str) -> DataFrame:
    return consumer.catch_up(
        read_feed_stream(consumer.spark, table_path(data_dir, "ticks"))
    )


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(read_archived_ticks(spark, data_dir))


def stream_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest each streamed tick exactly once; return the stored row counts per symbol and day."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_ingest"
    return quoted_days(_catch_up(raw.StoreConsumer(spark, job_dir), data_dir))


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest valid quote per symbol; a late tick never overwrites a newer quote."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_latest_quotes"
    return _catch_up(raw.LatestQuoteConsumer(spark, job_dir), data_dir)


def stream_feed_gaps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of feed gaps that exceed the fill limit."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_feed_gaps"
    return _catch_up(raw.GapConsumer(spark, job_dir), data_dir)


def stream_clean_ticks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of clean ticks, with spike thresholds computed from the stored history."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_clean_ticks"
    return _catch_up(
        cleaned.CleanTickConsumer(spark, job_dir, _history(spark, data_dir)), data_dir
    )


def stream_bars(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain one-minute bars per symbol, updating them when late ticks arrive."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_bars"
    return _catch_up(
        cleaned.BarConsumer(spark, job_dir, _history(spark, data_dir)), data_dir
    )


def stream_sync_strict(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit each pair's one-minute bars as soon as both legs have a quote in that minute."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_sync_strict"
    history = _history(spark, data_dir)
    pairs = read_watch_list(spark, data_dir)
    return _catch_up(cleaned.StrictConsumer(spark, job_dir, history, pairs), data_dir)


def stream_sync_session(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain each pair's gap-filled session table; late bars replace the filled values."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_sync_session"
    history = _history(spark, data_dir)
    pairs = read_watch_list(spark, data_dir)
    return _catch_up(cleaned.SessionConsumer(spark, job_dir, history, pairs), data_dir)


def stream_divergence_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for minutes when a pair's ratio diverges by three standard deviations."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_divergence_alerts"
    history = _history(spark, data_dir)
    pairs = read_watch_list(spark, data_dir)
    return _catch_up(cleaned.AlertConsumer(spark, job_dir, history, pairs), data_dir)

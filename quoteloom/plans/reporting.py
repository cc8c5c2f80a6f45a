"""Logging and publishing of the reports that jobs produce alongside their results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from quoteloom.sources.sinks import write_parquet

log = logging.getLogger(__name__)

LOGGED_ROWS = 50


def log_report(title: str, report: DataFrame) -> None:
    """Log the first ``LOGGED_ROWS`` rows if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        rows = report.limit(LOGGED_ROWS).toArrow().to_pandas()
        log.info("%s\n%s\n", title, rows.to_string(index=False))


def publish_report(report: DataFrame, path: str, sort_by: str) -> None:
    """Write the full report, and log the rows with the lowest ``sort_by`` values."""
    written = write_parquet(report, path)
    log_report(
        f"Lowest {sort_by} in {path}",
        written.orderBy(written[sort_by].asc_nulls_last()),
    )

"""Spark pipelines that turn raw bid/ask ticks into clean, time-aligned tables for pairs research.

This module exports the core API, from tick ingestion to publishing. See the subpackages for more.
"""

from quoteloom.datasets.preparation import (
    Broker,
    Settings,
    prepare,
    prepare_folder,
    prepare_watch_list,
    publish,
)
from quoteloom.operators.bars import resample
from quoteloom.operators.calendars import Session
from quoteloom.operators.cleaning import SpikeRule, clean, standardize
from quoteloom.operators.filling import Fill
from quoteloom.operators.wide import baseline, fidelity, session_table, strict_table
from quoteloom.sources.daily_files import read_daily_files, write_daily_files
from quoteloom.sources.feed_files import read_feed
from quoteloom.sources.sinks import write_csv, write_parquet
from quoteloom.sources.tables import read_table
from quoteloom.sources.tick_store import TickStore
from quoteloom.spark_session import get_session

__version__ = "0.1.0"

__all__ = [
    "Broker",
    "Fill",
    "Session",
    "Settings",
    "SpikeRule",
    "TickStore",
    "baseline",
    "clean",
    "fidelity",
    "get_session",
    "prepare",
    "prepare_folder",
    "prepare_watch_list",
    "publish",
    "read_daily_files",
    "read_feed",
    "read_table",
    "resample",
    "session_table",
    "standardize",
    "strict_table",
    "write_csv",
    "write_daily_files",
    "write_parquet",
]

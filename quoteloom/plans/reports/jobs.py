"""Jobs that report on the data quality of each pair's synchronized tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.formatting import (
    format_correlation,
    format_count,
    format_percent,
)
from quoteloom.functions.time import TIME
from quoteloom.operators import pairs, quality
from quoteloom.operators.activity import quoted_days
from quoteloom.operators.bars import bar_spans
from quoteloom.operators.calendars import session_grid
from quoteloom.operators.filling import DEFAULT_FILL, Fill
from quoteloom.operators.sync import PAIR_TABLE_COLUMNS, SIDES, PairBars, pair_fields
from quoteloom.plans.inputs import build_feed_bars, build_pair_bars
from quoteloom.sources.tables import read_table


def _quoted_minutes(spark: SparkSession, data_dir: str) -> PairBars:
    """Build bars without price columns, for reports that only need each leg's timestamps."""
    return build_pair_bars(spark, data_dir, fields=[])


def _strict_and_session_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    pair_bars = build_pair_bars(spark, data_dir, fields=["close"])
    quoted = pair_bars.quoted_pairs()
    strict = quality.pair_quality(pair_bars.strict(), quoted).withColumn(
        "sync", F.lit("strict")
    )
    session = quality.pair_quality(pair_bars.session(), quoted).withColumn(
        "sync", F.lit("session")
    )
    return strict.union(session)


def validate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the watch list before a run, reporting which entries pass and why others fail."""
    return pairs.validate_watch_list(
        read_table(spark, data_dir, "symbol_pairs"),
        read_table(spark, data_dir, "instruments"),
        quoted_days(read_table(spark, data_dir, "ticks")),
    )


def flag_real_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each pair's session closes as real or forward-filled per leg, for downstream models."""
    session = build_pair_bars(spark, data_dir, fields=["close"]).session()
    flags = ((F.col(f"{side}_age") == 0).alias(f"{side}_real") for side in SIDES)
    return session.select("pair_id", TIME, *pair_fields(["close"]), *flags)


def fidelity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of real (not forward-filled) rows per pair, table and leg."""
    return quality.fidelity_by_leg(
        _strict_and_session_quality(spark, data_dir), ["pair_id", "sync"]
    )


def basket_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report real, filled and missing rows per basket ticker in the strict and session tables."""
    pair_bars = build_pair_bars(spark, data_dir, fields=[], extra_symbols=True)

    def build_report(sync_mode: str, baskets: DataFrame) -> DataFrame:
        counts = quality.basket_fidelity(baskets, pair_bars.quoted_legs())
        return counts.select(
            "pair_id", F.lit(sync_mode).alias("sync"), *counts.columns[1:]
        )

    return build_report("strict", pair_bars.strict_baskets()).union(
        build_report("session", pair_bars.baskets())
    )


def sync_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair's closes, which drops if its legs are misaligned."""
    metrics = _strict_and_session_quality(spark, data_dir)
    return metrics.select("pair_id", "sync", "total_rows", "correlation")


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each pair's row counts, fidelity and correlation as human-readable strings."""
    pair_bars = build_pair_bars(spark, data_dir, fields=["close"])
    strict_counts = (
        pair_bars.strict().groupBy("pair_id").agg(F.count("*").alias("strict_rows"))
    )
    return (
        quality.pair_quality(pair_bars.session(), pair_bars.quoted_pairs())
        .join(strict_counts, "pair_id", "left")
        .fillna(0, ["strict_rows"])
        .select(
            "pair_id",
            format_count("strict_rows").alias("strict_rows"),
            format_count("total_rows").alias("session_rows"),
            format_count(F.col("strict_rows") - F.col("total_rows")).alias("row_diff"),
            format_percent("a_fidelity_pct").alias("a_fidelity"),
            format_percent("b_fidelity_pct").alias("b_fidelity"),
            format_correlation("correlation").alias("correlation"),
        )
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each pair's strict and session tables using six row counts."""
    pair_bars = _quoted_minutes(spark, data_dir)
    return quality.reconcile_pairs(
        pair_bars.strict(), pair_bars.session(), pair_bars.quoted_pairs()
    )


def lost_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List minutes quoted by both legs but excluded from the session table, with the reason."""
    strict = _quoted_minutes(spark, data_dir).strict()
    return quality.off_grid_rows(strict).select("pair_id", TIME, "reason")


def sample_lost_timestamps(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Preview the earliest ``count`` rows of ``lost_timestamps`` for each pair."""
    earliest = quality.first_or_last_rows(lost_timestamps(spark, data_dir), count)
    return earliest.select("pair_id", "position", TIME)


def added_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the session rows added by forward fill, with the age of each leg's bar."""
    session = _quoted_minutes(spark, data_dir).session()
    return session.where(F.greatest("a_age", "b_age") > 0).select(
        "pair_id", TIME, "a_age", "b_age"
    )


def preview_head_tail(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the first and last ``count`` rows of each pair's session table."""
    session = build_pair_bars(spark, data_dir).session().select(*PAIR_TABLE_COLUMNS)
    preview = quality.head_and_tail(session, count)
    return preview.select("pair_id", "side", "position", TIME, *pair_fields())


def daily_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pair's daily coverage of the full grid, to find days unsuitable for modelling."""
    pair_bars = _quoted_minutes(spark, data_dir)
    coverage = quality.daily_coverage(pair_bars.session(), pair_bars.grid())
    return coverage.join(pair_bars.quoted_pairs(), "pair_id", "left_semi")


def fill_limit_sweep(
    spark: SparkSession, data_dir: str, *, limits: Sequence[int] = (0, 1, 2, 5, 15, 60)
) -> DataFrame:
    """Measure each pair's trade-off between row count and fidelity across fill limits."""
    pair_bars = _quoted_minutes(spark, data_dir)
    session = pair_bars.session(Fill(max(limits)))
    return quality.fill_limit_effects(session, pair_bars.quoted_pairs(), limits)


def fill_error(
    spark: SparkSession, data_dir: str, *, limit: int = DEFAULT_FILL.limit
) -> DataFrame:
    """Measure forward-fill error against each symbol's real closes, by age of the source bar."""
    bars = build_feed_bars(spark, data_dir, fields=["close", "spread"])
    return quality.fill_errors(
        bars, session_grid(bar_spans(bars), ["symbol"]), Fill(limit)
    )

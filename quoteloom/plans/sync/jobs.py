"""Jobs that time-align the legs of each watch-list entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.statistics import pearson
from quoteloom.functions.time import TIME, Frequency
from quoteloom.operators import cleaning, quality, sync
from quoteloom.operators.bars import BAR_FIELDS
from quoteloom.operators.calendars import Session, venue_grid
from quoteloom.operators.filling import Fill
from quoteloom.operators.load import measure_load
from quoteloom.operators.lookup import filter_by_symbols
from quoteloom.operators.pairs import pair_legs, filter_pairs_with_data
from quoteloom.operators.sync import PAIR_TABLE_COLUMNS, PairBars
from quoteloom.plans.inputs import (
    read_feed_ticks,
    resolve_output_dir,
    read_watch_list,
    build_pair_bars,
)
from quoteloom.plans.reporting import publish_report
from quoteloom.runtime import materialize
from quoteloom.sources.tables import read_table


def _with_quality_report(
    synced: DataFrame, pair_bars: PairBars, report_path: str
) -> DataFrame:
    """Materialize the synchronized bars once, publish their quality report and return them."""
    synced = materialize(synced, "synced")
    publish_report(
        quality.pair_quality(synced, pair_bars.quoted_pairs()),
        report_path,
        "correlation",
    )
    return synced.select(*PAIR_TABLE_COLUMNS)


def sync_strict(
    spark: SparkSession,
    data_dir: str,
    *,
    frequency: Frequency = "1min",
    output_dir: str | None = None,
) -> DataFrame:
    """Return each pair's bars for intervals with quotes on both legs; write a quality report."""
    pair_bars = build_pair_bars(spark, data_dir, frequency)
    report_path = f"{resolve_output_dir(spark, output_dir)}/strict_quality"
    return _with_quality_report(pair_bars.strict(), pair_bars, report_path)


def sync_session(
    spark: SparkSession,
    data_dir: str,
    *,
    frequency: Frequency = "1min",
    output_dir: str | None = None,
) -> DataFrame:
    """Align each pair to the session grid, excluding holidays and filling short gaps.

    This is the primary output. Only intervals in which both legs have values are kept. Each leg's
    fidelity and the correlation of the close prices are written as a report. Raises an error if
    the frequency doesn't align with the session open.
    """
    pair_bars = build_pair_bars(spark, data_dir, Session(frequency).frequency)
    report_path = f"{resolve_output_dir(spark, output_dir)}/session_quality"
    return _with_quality_report(pair_bars.session(), pair_bars, report_path)


def sync_strict_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's one-second bars for seconds with quotes on both legs."""
    return build_pair_bars(spark, data_dir, "1s").strict().select(*PAIR_TABLE_COLUMNS)


def sync_session_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each pair to a one-second session grid, filling gaps of up to five seconds."""
    return build_pair_bars(spark, data_dir, "1s").session().select(*PAIR_TABLE_COLUMNS)


def sync_session_day_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each pair to the session grid without forward-filling prices across days."""
    session_bars = build_pair_bars(spark, data_dir).session(Fill(overnight=False))
    return session_bars.select(*PAIR_TABLE_COLUMNS)


def sync_session_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align baskets of any size to the session grid, requiring only the first two legs."""
    baskets = build_pair_bars(spark, data_dir, extra_symbols=True).baskets()
    return baskets.select("pair_id", TIME, "leg", "symbol", *BAR_FIELDS)


def sync_strict_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    frequency: Frequency = "1min",
    output_dir: str | None = None,
) -> DataFrame:
    """Align baskets of any size on the intervals in which their first two legs both have quotes.

    Each symbol's fidelity and the first two legs' close price correlation are written as a report.
    """
    pair_bars = build_pair_bars(spark, data_dir, frequency, extra_symbols=True)
    baskets = materialize(pair_bars.strict_baskets(), "baskets")
    close_exprs = (
        f"max(if(leg = {leg}, close, NULL)) AS {side}_close"
        for side, leg in sync.SIDES.items()
    )
    correlations = (
        baskets.where(F.col("leg").isin(*sync.SIDES.values()))
        .groupBy("pair_id", TIME)
        .agg(*map(F.expr, close_exprs))
        .groupBy("pair_id")
        .agg(pearson("a_close", "b_close").alias("correlation"))
    )
    fidelity = quality.basket_fidelity(baskets, pair_bars.quoted_legs())
    publish_report(
        fidelity.join(correlations, "pair_id", "left"),
        f"{resolve_output_dir(spark, output_dir)}/strict_basket_quality",
        "fidelity_pct",
    )
    return baskets.select("pair_id", TIME, "leg", "symbol", *BAR_FIELDS)


def sync_session_venue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each pair to the trading hours and closures of its first leg's venue."""
    pair_bars = build_pair_bars(spark, data_dir)
    listings = pair_bars.pairs.join(
        read_table(spark, data_dir, "instruments"), F.col("symbol_a") == F.col("symbol")
    ).select("pair_id", "venue", "session_open", "session_close")
    closures = read_table(spark, data_dir, "venue_closures")
    grid = venue_grid(pair_bars.spans(), ["pair_id"], listings, closures)
    return sync.sync_session(pair_bars.bars, pair_bars.pairs, grid).select(
        *PAIR_TABLE_COLUMNS
    )


def pair_asof_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each quote of a pair's first leg to the prevailing quote of its second leg."""
    pairs = read_watch_list(spark, data_dir)
    ticks = filter_by_symbols(read_feed_ticks(spark, data_dir), pair_legs(pairs))
    load_stats = measure_load(ticks)
    deduplicated = cleaning.unique_ticks(ticks, load_stats)
    thresholds = cleaning.spike_thresholds(deduplicated)
    # A symbol has clean ticks unless its threshold is zero, so this filter avoids an extra scan.
    pairs_with_data = filter_pairs_with_data(pairs, thresholds.where("threshold > 0"))
    return sync.sync_asof(
        cleaning.drop_spikes(deduplicated, thresholds, load_stats.symbols),
        pairs_with_data,
    )

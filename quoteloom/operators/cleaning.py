"""From raw ticks to clean ones: missing, invalid, duplicate and spiking quotes go, in order.

Standard ticks have ``datetime_utc, bid, ask, symbol, seq``. Clean ticks have
``symbol, datetime_utc, bid, ask, spread`` and are unique per symbol and millisecond.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions import quotes
from quoteloom.functions.time import TIME, epoch_hour
from quoteloom.operators.load import LoadStats, measure_load
from quoteloom.operators.lookup import join_lookup
from quoteloom.operators.quantiles import exact_quantiles, histogram

CLEAN_COLUMNS = ("symbol", TIME, "bid", "ask", "spread")
_TIEBREAK_COLUMNS = ("seq", "bid", "ask")


@dataclass(frozen=True)
class SpikeRule:
    """A spread spikes unless it is below ``multiplier`` times the symbol's ``quantile``."""

    quantile: float = 0.99
    multiplier: float = 5.0

    def __post_init__(self) -> None:
        if not 0 <= self.quantile <= 1 or self.multiplier <= 0:
            raise ValueError(
                f"Need a quantile from 0 to 1 and a positive multiplier: {self}"
            )


DEFAULT_SPIKE_RULE = SpikeRule()


def standardize(feed: DataFrame) -> DataFrame:
    """Standard ticks from rows that carry their time as epoch milliseconds."""
    return feed.select(
        F.timestamp_millis("time_msc").alias(TIME), "bid", "ask", "symbol", "seq"
    )


def drop_missing_quotes(ticks: DataFrame) -> DataFrame:
    """Drop ticks whose bid or ask is null, NaN or infinite."""
    return ticks.where(quotes.has_finite_prices())


def keep_valid_quotes(ticks: DataFrame) -> DataFrame:
    """Keep finite, positive, uncrossed quotes of a known symbol. Locked quotes stay."""
    return ticks.where(F.col("symbol").isNotNull() & quotes.is_valid_quote())


def _latest_by_aggregate(valid: DataFrame) -> DataFrame:
    """Time leads the keys, here and below, because a sort looks at the first key's prefix first."""
    latest = F.max(F.struct(*_TIEBREAK_COLUMNS)).alias("latest")
    return valid.groupBy(TIME, "symbol").agg(latest).select("symbol", TIME, "latest.*")


def _latest_by_window(by_symbol_hour: DataFrame) -> DataFrame:
    same_millisecond = Window.partitionBy(TIME, epoch_hour(), "symbol").orderBy(
        *_TIEBREAK_COLUMNS
    )
    return (
        by_symbol_hour.withColumn("successor", F.lead(TIME).over(same_millisecond))
        .where("successor IS NULL")
        .select("symbol", TIME, *_TIEBREAK_COLUMNS)
    )


def unique_ticks(ticks: DataFrame, load: LoadStats | None = None) -> DataFrame:
    """The valid quote that arrived last in each millisecond, with its ``spread``.

    A revised tick keeps its ``seq``; such a tie goes to the higher bid, then the higher ask.

    Copies are collapsed before the shuffle, however many there are. If a measured ``load`` proves
    that needless, the ticks are shuffled by symbol and hour instead, which leaves them where bars
    and hourly windows need them and saves these a shuffle of their own.
    """
    valid = keep_valid_quotes(ticks)
    if load is None or load.crowded:
        latest = _latest_by_aggregate(valid)
    else:
        latest = _latest_by_window(load.by_symbol_hour(valid))
    return latest.withColumn("spread", quotes.spread())


def spike_thresholds(
    unique: DataFrame, rule: SpikeRule = DEFAULT_SPIKE_RULE
) -> DataFrame:
    """Per symbol: ``unique_ticks``, the exact ``quantile_spread`` and the ``threshold``."""
    spreads = histogram(unique, ["symbol"], "spread")
    quantiles = exact_quantiles(spreads, ["symbol"], {"quantile_spread": rule.quantile})
    return quantiles.select(
        "symbol",
        F.col("total").alias("unique_ticks"),
        "quantile_spread",
        (F.col("quantile_spread") * rule.multiplier).alias("threshold"),
    )


def drop_spikes(
    unique: DataFrame,
    thresholds: DataFrame,
    symbol_count: int,
    columns: Sequence[str] = CLEAN_COLUMNS,
) -> DataFrame:
    """Keep spreads strictly below the threshold. A symbol without a threshold keeps all."""
    limits = thresholds.select("symbol", "threshold")
    return (
        join_lookup(unique, limits, ["symbol"], symbol_count, "left")
        .where(F.col("threshold").isNull() | (F.col("spread") < F.col("threshold")))
        .select(*columns)
    )


def clean(
    ticks: DataFrame,
    rule: SpikeRule = DEFAULT_SPIKE_RULE,
    columns: Sequence[str] = CLEAN_COLUMNS,
) -> DataFrame:
    """Clean ticks from standard ticks, with thresholds taken over all of them.

    Thresholds and filter read the same shuffle, so the ticks are shuffled once.
    """
    load = measure_load(ticks)
    unique = unique_ticks(ticks, load)
    return drop_spikes(unique, spike_thresholds(unique, rule), load.symbols, columns)

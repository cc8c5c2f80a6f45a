"""Mid-price OHLC bars, keyed by ``symbol`` and the bucket start time ``datetime_utc``.

Bars are sparse: a bucket without a tick has no row until ``densify`` adds one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.quotes import mid_price
from quoteloom.functions.time import (
    DAY_MS,
    HOUR_MS,
    TIME,
    Frequency,
    bucket_number,
    bucket_start,
    day_start_ms,
    frequency_ms,
    epoch_hour,
    utc_date,
)
from quoteloom.operators.load import repartition_by_size
from quoteloom.runtime import materialize, repartition_across_cores

BAR_FIELDS = ("open", "high", "low", "close", "bid", "ask", "spread")
BUCKETS_PER_CHUNK = 4096

# Aggregates that merge a bucket's bars. A tick is a bar whose OHLC prices all equal its mid.
_ROLLUP_EXPRS = (
    f"min_by(open, {TIME}) AS open",
    "max(high) AS high",
    "min(low) AS low",
    f"max_by(close, {TIME}) AS close",
    f"max_by(bid, {TIME}) AS bid",
    f"max_by(ask, {TIME}) AS ask",
    "max(spread) AS spread",
    "sum(tick_count) AS tick_count",
)


def bar_fields(bars: DataFrame) -> list[str]:
    """Return the bar fields in ``bars``. Grid operators select only these to keep rows narrow."""
    return [field for field in BAR_FIELDS if field in bars.columns]


def _aggregate_bars(
    bars: DataFrame, bucket: Column, *derived_keys: Column
) -> DataFrame:
    return (
        bars.groupBy(bucket.alias("bucket"), *derived_keys, "symbol")
        .agg(*map(F.expr, _ROLLUP_EXPRS))
        .select("symbol", F.col("bucket").alias(TIME), *BAR_FIELDS, "tick_count")
    )


def _roll_up_anchored(bars: DataFrame, step_ms: int) -> DataFrame:
    if HOUR_MS % step_ms == 0:
        # Also grouping by hour lets Spark reuse the clean ticks' partitioning and skip a shuffle.
        return _aggregate_bars(bars, bucket_start(step_ms), epoch_hour())
    if DAY_MS % step_ms == 0:
        return _aggregate_bars(bars, bucket_start(step_ms))
    # Origins are always at midnight, so buckets of gcd(step, day) align with any origin.
    partial_bars = materialize(
        _aggregate_bars(bars, bucket_start(math.gcd(step_ms, DAY_MS))), "bars"
    )
    origins = partial_bars.groupBy("symbol").agg(
        day_start_ms(utc_date(F.min(TIME))).alias("origin_ms")
    )
    anchored = partial_bars.join(materialize(origins, "origins"), "symbol")
    return _aggregate_bars(
        anchored, bucket_start(step_ms, origin_ms=F.col("origin_ms"))
    )


def resample(clean_ticks: DataFrame, frequency: Frequency = "1min") -> DataFrame:
    """Aggregate ticks into mid-price OHLC bars with last quote, maximum spread and tick count.

    Buckets are anchored at midnight on each symbol's first day, which matters only when the
    frequency doesn't divide a day evenly.
    """
    one_tick_bars = clean_ticks.withColumns(
        {
            **dict.fromkeys(("open", "high", "low", "close"), mid_price()),
            "tick_count": F.lit(1),
        }
    )
    return _roll_up_anchored(one_tick_bars, frequency_ms(frequency))


def roll_up(bars: DataFrame, frequency: Frequency) -> DataFrame:
    """Aggregate bars to a coarser ``frequency``, which must be a multiple of their interval."""
    step_ms = frequency_ms(frequency)
    bucket = bucket_start(math.gcd(step_ms, DAY_MS))
    return _roll_up_anchored(
        repartition_by_size(bars, bars.count(), bucket, "symbol"), step_ms
    )


def bar_spans(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each symbol's first and last timestamps as ``first_utc`` and ``last_utc``.

    Any ``extra_aggs`` are computed in the same pass.
    """
    bounds = F.min(TIME).alias("first_utc"), F.max(TIME).alias("last_utc")
    return bars.groupBy("symbol").agg(*bounds, *extra_aggs)


def downsample_to_width(
    bars: DataFrame, width: int, frequency: Frequency = "1min"
) -> DataFrame:
    """Downsample each symbol's full history to at most ``width`` bars for charting.

    Buckets are anchored at the symbol's first bar and use the smallest multiple of ``frequency``
    that fits. Unlike sampling, this preserves highs, lows and peak spreads at chart resolution.
    """
    if width < 1:
        raise ValueError(f"A chart needs room for at least one bar, not {width}")
    step = frequency_ms(frequency)
    first_ms = F.unix_millis("first_utc")
    last_ms = F.unix_millis("last_utc")
    bucket_ms = (F.floor((last_ms - first_ms) / (step * width)) + 1) * step
    bucket_specs = bar_spans(bars).select(
        "symbol", first_ms.alias("origin_ms"), bucket_ms.alias("length_ms")
    )
    anchored = bars.join(materialize(bucket_specs, "scales"), "symbol")
    return _aggregate_bars(
        anchored, bucket_start(F.col("length_ms"), origin_ms=F.col("origin_ms"))
    )


def add_empty_buckets(
    df: DataFrame, spans: DataFrame, keys: Sequence[str], frequency: Frequency
) -> DataFrame:
    """Add a row of nulls for each missing bucket within a key's spans.

    Spans are split into chunks to bound array size. Only the input rows and one marker per chunk
    are shuffled; each is then exploded into the buckets up to the next row. Rows in the same
    bucket that populate different columns are merged.
    """
    step = frequency_ms(frequency)
    chunk_ms = step * BUCKETS_PER_CHUNK
    markers = (
        spans.selectExpr(
            *keys, "unix_millis(first_utc) AS first", "unix_millis(last_utc) AS last"
        )
        .selectExpr(
            "*",
            f"explode(sequence(floor(first / {chunk_ms}), floor(last / {chunk_ms}))) strip",
        )
        .selectExpr(
            *keys,
            "strip",
            f"greatest(first, strip * {chunk_ms} + pmod(first, {step})) AS at",
            f"least(last, (strip + 1) * {chunk_ms} - 1) AS span_end",
        )
    )
    chunked = df.withColumns(
        {"strip": bucket_number(chunk_ms), "at": F.unix_millis(TIME)}
    ).drop(TIME)
    value_columns = [name for name in df.columns if name not in (*keys, TIME)]
    merged = (
        repartition_across_cores(
            chunked.unionByName(markers, allowMissingColumns=True), "strip", *keys
        )
        .groupBy("strip", *keys, "at")
        .agg(*(F.max(name).alias(name) for name in ("span_end", *value_columns)))
    )
    # Unless the step divides a day evenly, spans that start on different days are misaligned.
    offset_keys = [f"pmod(at, {step})"] if DAY_MS % step else []
    over_clause = (
        f"OVER (PARTITION BY {', '.join(['strip', *keys, *offset_keys])} ORDER BY at)"
    )
    return (
        merged.selectExpr(
            "*",
            f"least(lead(at) {over_clause} - 1, max(span_end) {over_clause}) AS until",
        )
        .where("at <= until")
        .selectExpr("*", f"explode(sequence(at, until, {step})) AS bucket")
        .selectExpr(
            *keys,
            f"timestamp_millis(bucket) AS {TIME}",
            *(f"if(bucket = at, {name}, NULL) AS {name}" for name in value_columns),
        )
    )


def densify(bars: DataFrame, frequency: Frequency = "1min") -> DataFrame:
    """Return every bucket from each symbol's first bar to its last, with nulls in the gaps."""
    return add_empty_buckets(bars, bar_spans(bars), ["symbol"], frequency)

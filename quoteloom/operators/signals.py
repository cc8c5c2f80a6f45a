"""Signals for synchronized pairs: rolling z-scores, divergence and lead-lag correlation."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quoteloom.functions.statistics import pearson
from quoteloom.functions.time import DAY_MS, MINUTE_MS, TIME, bucket_number
from quoteloom.operators.pairs import pair_legs
from quoteloom.operators.sequences import (
    find_runs,
    number_rows,
    assign_overlapping_blocks,
    block_window,
)
from quoteloom.operators.sync import SIDES
from quoteloom.runtime import materialize, repartition_across_cores

ZSCORE_ROWS = 60
MIN_STDDEV = 1e-9
BLOCK_ROWS = 4096
MIN_SHARED_RETURNS = 30


def log_ratios(session_df: DataFrame, *extra_cols: str) -> DataFrame:
    log_ratio = F.ln(F.col("a_close") / F.col("b_close"))
    return session_df.select(
        "pair_id", "date", TIME, log_ratio.alias("log_ratio"), *extra_cols
    )


def with_trailing_windows(
    df: DataFrame,
    look_back: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns computed over up to ``look_back`` preceding rows of each pair.

    Rows are numbered (``row``) and split into blocks, each overlapping the end of the previous
    one. ``build_columns`` receives the ordered window of a block.
    """
    numbered_df = number_rows(materialize(df, "series"), ["pair_id"], F.col("date"))
    blocked_df = assign_overlapping_blocks(
        numbered_df, F.col("row"), BLOCK_ROWS, look_back
    )
    return (
        repartition_across_cores(blocked_df, "block", "pair_id")
        .withColumns(dict(build_columns(block_window(["pair_id"], "row"))))
        .where(~F.col("borrowed"))
        .drop("borrowed")
    )


def zscore(window: WindowSpec, look_back: int = ZSCORE_ROWS) -> Column:
    """Compute the z-score of ``log_ratio`` against the preceding ``look_back`` rows.

    The result is null if there are too few rows or their deviation is below ``MIN_STDDEV``.
    """
    trailing_window = window.rowsBetween(-look_back, -1)
    stddev = F.stddev_samp("log_ratio").over(trailing_window)
    score = F.try_divide(
        F.col("log_ratio") - F.avg("log_ratio").over(trailing_window), stddev
    )
    return F.when((F.col("row") >= look_back) & (stddev >= MIN_STDDEV), score)


def rolling_zscore(session_df: DataFrame, look_back: int = ZSCORE_ROWS) -> DataFrame:
    """Compute ``log_ratio`` and ``zscore`` per session row; the window spans days and gaps."""
    return with_trailing_windows(
        log_ratios(session_df),
        look_back,
        lambda window: {"zscore": zscore(window, look_back)},
    )


def divergence_episodes(
    scored_df: DataFrame, entry_threshold: float = 2.0, exit_threshold: float = 0.5
) -> DataFrame:
    """Find episodes from ``abs(zscore) >= entry_threshold`` until it reverts to ``exit_threshold``.

    No stateful scan is needed: an episode is the tail of a run of same-sign scores beyond
    ``exit_threshold``, starting at the first score that reaches ``entry_threshold``.
    """
    scores = materialize(
        scored_df.select("pair_id", "date", TIME, "zscore").dropna(), "scores"
    )
    abs_zscore = F.abs("zscore")
    is_entry = abs_zscore >= entry_threshold
    runs = find_runs(
        number_rows(scores, ["pair_id"], F.col("date")),
        ["pair_id"],
        block=F.col("date"),
        state=F.when(
            abs_zscore > exit_threshold, F.signum("zscore").cast("int")
        ).otherwise(0),
        measures={
            "opened_utc": (F.min, F.when(is_entry, F.col(TIME))),
            "opening_row": (F.min, F.when(is_entry, F.col("row"))),
            "last_row": (F.max, F.col("row")),
            "peak": (F.max, abs_zscore),
        },
        wanted=F.col("opened_utc").isNotNull(),
    )
    return runs.select(
        "pair_id",
        "opened_utc",
        F.col("next_utc").alias("closed_utc"),
        F.col("state").alias("side"),
        (F.col("last_row") - F.col("opening_row") + 1).alias("open_rows"),
        "peak",
    )


def bucket_returns(bars: DataFrame, step_ms: int) -> DataFrame:
    """Compute simple returns between closes of adjacent buckets, as ``symbol, bucket, value``."""
    closes = bars.select("symbol", bucket_number(step_ms).alias("bucket"), "close")
    window = block_window(["symbol"], "bucket")
    is_adjacent = F.lag("bucket").over(window) == F.col("bucket") - 1
    simple_return = F.when(
        is_adjacent, F.col("close") / F.lag("close").over(window) - 1
    )
    return (
        assign_overlapping_blocks(closes, F.col("bucket"), BLOCK_ROWS, look_back=1)
        .select("symbol", "bucket", simple_return.alias("value"))
        .where(F.col("value").isNotNull())
    )


def lead_lag(bars: DataFrame, pairs: DataFrame, max_lag: int = 5) -> DataFrame:
    """Cross-correlate minute returns per pair and lag; a positive lag means the first leg leads.

    Both legs are merged into one sequence per pair and day. After the shuffle, a sliding window
    matches each first-leg return to the second-leg returns within ``max_lag`` minutes.
    """
    returns = (
        bucket_returns(bars, MINUTE_MS).join(pair_legs(pairs), "symbol").drop("symbol")
    )
    blocked_df = assign_overlapping_blocks(
        returns, F.col("bucket"), DAY_MS // MINUTE_MS, max_lag, max_lag
    )
    lag_window = block_window(["pair_id"], "bucket").rangeBetween(-max_lag, max_lag)
    leg_b_return = F.when(F.col("leg") == SIDES["b"], F.struct("bucket", "value"))
    lag = (F.col("partner.bucket") - F.col("bucket")).cast("int").alias("lag_minutes")
    correlation = F.when(
        F.count("*") >= MIN_SHARED_RETURNS, pearson("value", "partner.value")
    )
    metrics = (
        blocked_df.withColumn("partners", F.collect_list(leg_b_return).over(lag_window))
        .where((F.col("leg") == SIDES["a"]) & ~F.col("borrowed"))
        .withColumn("partner", F.explode("partners"))
        .groupBy("pair_id", lag)
        .agg(F.count("*").alias("observations"), correlation.alias("correlation"))
    )
    all_lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias(
        "lag_minutes"
    )
    return (
        pairs.select("pair_id", all_lags)
        .join(metrics, ["pair_id", "lag_minutes"], "left")
        .fillna(0, ["observations"])
    )

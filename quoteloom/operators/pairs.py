"""Watch list operators for pairs (``pair_id, symbol_a, symbol_b``) and their 1-indexed legs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAIR_COLUMNS = ("pair_id", "symbol_a", "symbol_b")


def filter_valid_pairs(watch_list: DataFrame) -> DataFrame:
    """Return the entries with two distinct, non-null symbols."""
    return watch_list.where(F.col("symbol_a") != F.col("symbol_b"))


def filter_pairs_with_data(pairs: DataFrame, df: DataFrame) -> DataFrame:
    """Return the pairs whose legs both appear in the ``symbol`` column of ``df``."""
    symbols = df.select("symbol").distinct()
    return (
        pairs.join(symbols.toDF("symbol_a"), "symbol_a", "left_semi")
        .join(symbols.toDF("symbol_b"), "symbol_b", "left_semi")
        .select(*pairs.columns)
    )


def _explode_legs(pairs: DataFrame, tickers: Column) -> DataFrame:
    return pairs.select(
        "pair_id", F.posexplode(tickers).alias("index", "symbol")
    ).select("pair_id", (F.col("index") + 1).alias("leg"), "symbol")


def pair_legs(pairs: DataFrame) -> DataFrame:
    """Return ``pair_id, leg, symbol`` for the two required legs of each pair."""
    return _explode_legs(pairs, F.array("symbol_a", "symbol_b"))


def basket_legs(pairs: DataFrame) -> DataFrame:
    """Return ``pair_id, leg, symbol``, deduplicated and including non-null ``extra_symbols``."""
    extra_symbols = F.array_compact(F.coalesce("extra_symbols", F.array()))
    return _explode_legs(
        pairs, F.array_union(F.array("symbol_a", "symbol_b"), extra_symbols)
    )


def validate_tickers(tickers: Sequence[str], at_least: int = 1) -> list[str]:
    """Deduplicate tickers in order; raise ``ValueError`` if they are invalid or too few remain."""
    unique_tickers = [] if isinstance(tickers, str) else list(dict.fromkeys(tickers))
    if len(unique_tickers) < at_least or not all(
        isinstance(name, str) for name in unique_tickers
    ):
        raise ValueError(
            f"Need a list of at least {at_least} different symbols, got {tickers!r}"
        )
    return unique_tickers


def single_entry_watch_list(spark: SparkSession, tickers: Sequence[str]) -> DataFrame:
    """Build a single-row watch list from ``tickers``."""
    symbol_a, symbol_b, *extra_symbols = validate_tickers(tickers, at_least=2)
    return spark.range(0, 1, numPartitions=1).select(
        F.col("id").alias("pair_id"),
        F.lit(symbol_a).alias("symbol_a"),
        F.lit(symbol_b).alias("symbol_b"),
        F.lit(extra_symbols).cast("array<string>").alias("extra_symbols"),
    )


def validate_watch_list(
    watch_list: DataFrame, instruments: DataFrame, quoted_days: DataFrame
) -> DataFrame:
    """Return each entry's status: the first failed check that prevents synchronization, or ``ok``.

    ``quoted_days`` has one row per ``symbol`` and ``date`` with at least one tick.
    """
    legs = pair_legs(filter_valid_pairs(watch_list))
    listed_leg_counts = (
        legs.join(instruments, "symbol", "left_semi")
        .groupBy("pair_id")
        .agg(F.count("*").alias("listed_legs"))
    )
    overlap = (
        legs.join(quoted_days, "symbol")
        .groupBy("pair_id", "date")
        .agg(F.min("leg").alias("first_leg"), F.max("leg").alias("last_leg"))
        .groupBy("pair_id")
        .agg(
            (F.min("first_leg") < F.max("last_leg")).alias("both_quoted"),
            F.count_if(F.col("first_leg") < F.col("last_leg"))
            .cast("int")
            .alias("shared_days"),
        )
    )
    status = (
        F.when(F.col("symbol_a").isNull() | F.col("symbol_b").isNull(), "missing_leg")
        .when(F.col("symbol_a") == F.col("symbol_b"), "same_leg")
        .when(~F.col("listed_legs").eqNullSafe(2), "unlisted")
        .when(~F.col("both_quoted").eqNullSafe(True), "no_ticks")
        .when(F.col("shared_days") == 0, "no_overlap")
        .otherwise("ok")
    )
    return (
        watch_list.join(listed_leg_counts, "pair_id", "left")
        .join(overlap, "pair_id", "left")
        .select(
            "pair_id",
            status.alias("status"),
            F.when(status.isin("no_overlap", "ok"), F.col("shared_days")).alias(
                "shared_days"
            ),
        )
    )

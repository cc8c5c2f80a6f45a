"""Join per-symbol lookup tables to ticks while avoiding skew from high-volume symbols."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.time import TIME

# Lookup rows hold a key and a few numbers, so this limit keeps broadcasts below about 200 MB.
BROADCAST_ROW_LIMIT = 2_000_000
SALT_BUCKETS = 64


def join_lookup(
    ticks: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str] = ("symbol",),
    lookup_count: int | None = None,
    how: str = "inner",
    salt_by: str = TIME,
) -> DataFrame:
    """Join a lookup table of about ``lookup_count`` rows, counting them if no estimate is given.

    A small lookup is broadcast to avoid shuffling the ticks. A large one uses a salted join: the
    lookup is replicated per salt bucket, and ticks are assigned a salt by hashing ``salt_by``.
    """
    if (
        lookup.count() if lookup_count is None else lookup_count
    ) <= BROADCAST_ROW_LIMIT:
        return ticks.join(F.broadcast(lookup), list(keys), how)
    salted_ticks = ticks.withColumn(
        "salt", F.pmod(F.hash(salt_by), F.lit(SALT_BUCKETS))
    )
    salted_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_ticks.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def filter_by_symbols(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the standard ticks whose symbol appears in ``symbols``."""
    return join_lookup(ticks, symbols.select("symbol"), how="left_semi")

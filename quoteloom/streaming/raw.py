"""Consumers of the raw feed, without spike filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.datasets.gaps import GapTable
from quoteloom.functions import quotes
from quoteloom.functions.time import TIME
from quoteloom.operators.cleaning import keep_valid_quotes, standardize
from quoteloom.runtime import materialize
from quoteloom.sources.partitioned import PartitionedTable
from quoteloom.sources.tick_store import TickStore
from quoteloom.streaming.consumer import Consumer


class StoreConsumer(Consumer):
    """Stores each tick exactly once in its event-date partition, even if late or duplicated."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = TickStore(spark, f"{folder}/store")

    def process(self, batch_df: DataFrame) -> None:
        self.store.add_new_ticks(batch_df)

    def logs(self) -> Sequence[PartitionedTable]:
        return [self.store.files, self.store.manifest]

    def read(self) -> DataFrame:
        return self.store.read()


class GapConsumer(Consumer):
    """Reports long gaps in the feed. A late tick can split, shorten or retract a reported gap."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.gaps = GapTable(spark, f"{folder}/gaps")

    def process(self, batch_df: DataFrame) -> None:
        self.gaps.add(batch_df)

    def logs(self) -> Sequence[PartitionedTable]:
        return [self.gaps.alive]

    def read(self) -> DataFrame:
        return self.gaps.read()


class LatestQuoteConsumer(Consumer):
    """Maintains a table of the latest valid quote for each symbol.

    State is bounded to one row per symbol, so this consumer uses Spark's state store.
    """

    output_mode = "update"
    SHARDS = 4

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            f"symbol string, {TIME} timestamp, seq long, "
            "bid double, ask double, mid double, spread double, shard int"
        )
        self.board = PartitionedTable(
            spark, f"{folder}/board", schema, ("shard",), TIME
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return (
            keep_valid_quotes(standardize(feed_df))
            .groupBy("symbol")
            .agg(F.max(F.struct(TIME, "seq", "bid", "ask")).alias("latest"))
            .select("symbol", "latest.*")
            .withColumns(
                {
                    "mid": quotes.mid_price(),
                    "spread": quotes.spread(),
                    "shard": F.pmod(F.hash("symbol"), F.lit(self.SHARDS)),
                }
            )
        )

    def process(self, batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df, "quotes")
        self.board.upsert(updates_df, updates_df.select("shard", "symbol"))

    def read(self) -> DataFrame:
        return self.board.read().drop("shard")

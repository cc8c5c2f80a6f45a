"""Spike thresholds that are immutable once saved, so published rows never need recleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom import filesystem
from quoteloom.operators import cleaning
from quoteloom.operators.cleaning import DEFAULT_SPIKE_RULE, SpikeRule
from quoteloom.operators.load import measure_load


class SavedThresholds:
    def __init__(
        self, spark: SparkSession, path: str, rule: SpikeRule = DEFAULT_SPIKE_RULE
    ) -> None:
        self.spark = spark
        self.path = path
        self.rule = rule

    def exist(self) -> bool:
        return filesystem.is_complete(self.spark, self.path)

    def read(self) -> DataFrame:
        paths = [self.path] if filesystem.exists(self.spark, self.path) else []
        return self.spark.read.schema("symbol string, threshold double").parquet(*paths)

    def learn_missing(self, ticks: DataFrame) -> None:
        """Compute and save a threshold from standardized ticks for each symbol that has none."""
        new_symbol_ticks = ticks.join(self.read(), "symbol", "left_anti")
        new_thresholds = cleaning.spike_thresholds(
            cleaning.unique_ticks(new_symbol_ticks), self.rule
        )
        new_thresholds.select("symbol", "threshold").write.mode("append").parquet(
            self.path
        )

    def clean(self, ticks: DataFrame) -> DataFrame:
        """Deduplicate standardized ticks and drop spikes for symbols with a saved threshold."""
        thresholds = self.read()
        deduplicated_ticks = cleaning.unique_ticks(ticks, measure_load(ticks))
        return cleaning.drop_spikes(deduplicated_ticks, thresholds, thresholds.count())

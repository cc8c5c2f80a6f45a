"""Session tables loaded incrementally in whole days, without reprocessing their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.datasets.bars import bar_table
from quoteloom.datasets.daily import with_date_and_hour
from quoteloom.datasets.pairs import SessionTable
from quoteloom.datasets.thresholds import SavedThresholds
from quoteloom.operators.bars import resample
from quoteloom.runtime import run_concurrently, materialize, short_lived_scratch


class SessionDataset:
    """The ``thresholds``, ``bars`` and ``session`` tables of a watch list, under one folder."""

    def __init__(self, spark: SparkSession, folder: str, pairs: DataFrame) -> None:
        self.spark = spark
        self.thresholds = SavedThresholds(spark, f"{folder}/thresholds")
        self.bars = bar_table(spark, f"{folder}/bars")
        self.session = SessionTable(f"{folder}/session", self.bars, pairs)

    def extend(self, ticks: DataFrame) -> None:
        """Publish complete symbol-days of standardized ticks, overwriting any that already exist.

        A symbol's spike threshold is fixed by its first batch of ticks. Historical ticks are not
        reread: fills across day boundaries use the stored bars.
        """
        symbol_days = with_date_and_hour(ticks).select("symbol", "date").distinct()
        with short_lived_scratch(self.spark):
            changed_days, _ = run_concurrently(
                self.spark,
                lambda: materialize(symbol_days, "touched-days"),
                lambda: self.thresholds.learn_missing(ticks),
            )
            self.bars.upsert(
                with_date_and_hour(resample(self.thresholds.clean(ticks))), changed_days
            )
            self.session.refresh(changed_days)

    def read(self) -> DataFrame:
        return self.session.read()

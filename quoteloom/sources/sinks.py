"""Parquet and CSV sinks. Each write overwrites the output of the previous run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from quoteloom import filesystem
from quoteloom.functions.formatting import format_utc
from quoteloom.functions.time import TIME
from quoteloom.runtime import repartition_for_write

# RFC 4180 quoting, with leading and trailing whitespace preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def safe_overwrite_writer(table: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``path`` exists and is not a previous output.

    Outputs are identified by a hidden sibling marker file, created before the first write.
    """
    spark = table.sparkSession
    parent, slash, name = str(path).rstrip("/").rpartition("/")
    marker_path = f"{parent}{slash}.{name}.quoteloom"
    if not filesystem.exists(spark, marker_path):
        if filesystem.exists(spark, path):
            raise FileExistsError(
                f"{path} exists and is not an output of an earlier run"
            )
        filesystem.touch(spark, marker_path)
    return table.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_parquet(
    table: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_files_by: Sequence[str] = (),
) -> DataFrame:
    """Write Snappy-compressed Parquet and read it back with the original schema."""
    output_df = repartition_for_write(table, *partition_by) if partition_by else table
    if sort_files_by:
        output_df = output_df.sortWithinPartitions(*partition_by, *sort_files_by)
    writer = safe_overwrite_writer(output_df, path)
    writer.parquet(path, partitionBy=list(partition_by), compression="snappy")
    written_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return written_df.select(*table.columns) if partition_by else written_df


def write_csv(table: DataFrame, path: str) -> None:
    """Write CSV files with headers. Rows are sorted by time when read in filename order."""
    output_df = table.orderBy(TIME).withColumn(TIME, format_utc(TIME))
    safe_overwrite_writer(output_df, path).csv(path, header=True, **CSV_DIALECT)

"""Write CSV outputs for many pairs at once, with symbol-specific headers for each pair.

Each output is a ``pair_id=<id>/sync=<name>`` directory, further partitioned by ``year`` so that no
task writes a pair's entire history. Each year has one file, with a header and rows sorted by time.
The header is written as a regular first row, which lets a single job write all outputs.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.formatting import format_utc
from quoteloom.functions.time import TIME, utc_date
from quoteloom.operators.bars import BAR_FIELDS
from quoteloom.operators.sync import PAIR_TABLE_COLUMNS, SIDES, pair_fields
from quoteloom.runtime import repartition_across_cores
from quoteloom.sources.sinks import CSV_DIALECT, safe_overwrite_writer

_OUTPUT_KEYS = ["pair_id", "sync"]
_FILE_KEYS = [*_OUTPUT_KEYS, "year"]
_CSV_COLUMNS = [TIME, *pair_fields()]
_EMPTY_OUTPUT_YEAR = 0


def write_pair_csv(
    tables: Mapping[str, DataFrame], pairs: DataFrame, path: str
) -> None:
    """Write each named table for each pair, overwriting previous outputs.

    An output with no rows gets a header-only file.
    """
    data_df = reduce(
        DataFrame.union,
        (
            table.select(*PAIR_TABLE_COLUMNS, F.lit(name).alias("sync"))
            for name, table in tables.items()
        ),
    ).withColumn("year", F.year(utc_date()))
    header_cols = (
        F.concat(f"symbol_{side}", F.lit(f"_{field}"))
        for side in SIDES
        for field in BAR_FIELDS
    )
    headers_df = (
        pairs.withColumn("sync", F.explode(F.lit(list(tables))))
        .join(data_df.select(*_FILE_KEYS).distinct(), _OUTPUT_KEYS, "left")
        .fillna(_EMPTY_OUTPUT_YEAR, ["year"])
        .select(*_FILE_KEYS, F.array(F.lit(TIME), *header_cols).alias("header"))
    )
    value_cols = [
        format_utc(TIME),
        *(F.col(name).cast("string") for name in pair_fields()),
    ]
    output_cols = (
        F.coalesce(F.col("header")[index], value).alias(name)
        for index, (name, value) in enumerate(
            zip(_CSV_COLUMNS, value_cols, strict=True)
        )
    )
    output_df = (
        repartition_across_cores(
            data_df.unionByName(headers_df, allowMissingColumns=True), *_FILE_KEYS
        )
        .sortWithinPartitions(*_FILE_KEYS, F.asc_nulls_first(TIME))
        .select(*_FILE_KEYS, *output_cols)
    )
    safe_overwrite_writer(output_df, path).partitionBy(*_FILE_KEYS).csv(
        path, **CSV_DIALECT
    )


def summarize_pair_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return each output's header, data row count, first and last time, and sum of close prices."""
    csv_fields = ", ".join(f"{name} string" for name in _CSV_COLUMNS)
    schema = f"{csv_fields}, pair_id long, sync string, year int"
    lines_df = spark.read.csv(path, schema, multiLine=True, **CSV_DIALECT).withColumn(
        "line", F.monotonically_increasing_id()
    )
    is_data = F.col(TIME) != TIME
    data_line = F.when(is_data, F.struct("year", "line", TIME))
    close_sum = F.when(
        is_data, F.col("a_close").cast("double") + F.col("b_close").cast("double")
    )
    return (
        lines_df.select(
            *_OUTPUT_KEYS,
            F.when(~is_data, F.concat_ws(",", *_CSV_COLUMNS)).alias("header"),
            data_line.alias("data_line"),
            close_sum.alias("closes"),
        )
        .groupBy(*_OUTPUT_KEYS)
        .agg(
            F.max("header").alias("header"),
            F.count("data_line").alias("data_rows"),
            F.min("data_line")[TIME].alias("first_time"),
            F.max("data_line")[TIME].alias("last_time"),
            F.sum("closes").alias("close_sum"),
        )
    )

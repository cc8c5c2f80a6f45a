"""Reader for broker feed exports, which may have extra columns and no sequence numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom import filesystem
from quoteloom.operators.lookup import join_lookup
from quoteloom.runtime import materialize
from quoteloom.sources.tables import FEED_SCHEMA

REQUIRED_COLUMNS = ("symbol", "time", "time_msc", "bid", "ask")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, merging the schemas of all its files.

    Columns in ``FEED_SCHEMA`` are cast to their declared types. If no file has ``seq``, rows are
    numbered by file name and then by row index. The numbers are stable across runs as long as new
    files sort after existing ones.
    """
    feed = spark.read.parquet(filesystem.escape_glob(str(path)), mergeSchema=True)
    if missing_columns := [
        name for name in REQUIRED_COLUMNS if name not in feed.columns
    ]:
        raise ValueError(
            f"The feed at {path} lacks the columns {', '.join(missing_columns)}"
        )
    schema_fields = (field.split() for field in FEED_SCHEMA.split(", "))
    casts = {
        name: F.col(name).cast(dtype)
        for name, dtype in schema_fields
        if name in feed.columns
    }
    feed = feed.withColumns(casts)
    if "seq" in feed.columns:
        return feed

    with_metadata = feed.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    # The unpartitioned window is safe: it has one row per file, like Spark's own file listing.
    seq_offset = (F.sum("count").over(Window.orderBy("_file")) - F.col("count")).alias(
        "_first"
    )
    file_offsets = materialize(
        with_metadata.groupBy("_file").count().select("_file", seq_offset), "feed-files"
    )
    with_offsets = join_lookup(with_metadata, file_offsets, ["_file"], salt_by="_row")
    return with_offsets.withColumn("seq", F.expr("_first + _row")).drop(
        "_file", "_row", "_first"
    )

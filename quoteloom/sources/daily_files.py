"""Read and write archives of daily files, ``<root>/<symbol>/<symbol>_<YYYY-MM-DD>.parquet``.

Single-machine downloaders store ticks in this layout. An archive snapshot is a table of all the
files' rows, with the directory in ``symbol`` and the file in ``file_name``. A day too large for one
task is stored as a directory of numbered part files under the same name, which Parquet readers
treat as one dataset.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom import filesystem
from quoteloom.functions.names import daily_file_date, daily_file_name
from quoteloom.functions.time import Day, date_of_millis, date_within, naive_as_utc
from quoteloom.operators.cleaning import standardize
from quoteloom.operators.load import TASK_ROWS, max_rows_per_task
from quoteloom.operators.lookup import join_lookup
from quoteloom.runtime import materialize, pickle_module_by_value, task_count
from quoteloom.sources.sinks import write_parquet
from quoteloom.sources.tables import QUOTE_COLUMNS

pickle_module_by_value(__name__)

# ``time`` is omitted: it is unused, and pandas writes it in nanoseconds, which Spark rejects.
_READ_SCHEMA = "time_msc long, bid double, ask double, seq long"
# A derived ``seq`` packs the date, part number and row index, from high bits to low.
_DATE_SHIFT, _PART_SHIFT = 47, 29
_FILE_KEYS = ["symbol", "file_name"]
_FILE_PATH_COLUMN = "_metadata.file_path"


def _escape_name(name: str) -> str:
    """Escape a name as a single path segment visible to Spark. Ordinary names are unchanged.

    Separators are percent-encoded, and a name that would be hidden or empty gets a leading ``%``.
    """
    encoded = re.sub(r"[/%:\\\x00]", lambda match: f"%{ord(match.group()):02X}", name)
    return re.sub(r"\A(?=[._]|\Z)", "%", encoded)


def _decode_symbol(dir_name: Column) -> Column:
    """Decode a directory name from a URI by reversing URI encoding and then ``_escape_name``."""

    def unquote(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    decoded = unquote(F.regexp_replace(unquote(dir_name), r"\A%(?=[._]|\z)", ""))
    return F.when(dir_name.contains("%"), decoded).otherwise(dir_name)


def _list_symbol_folders(spark: SparkSession, root: str) -> list[str]:
    return filesystem.glob(spark, f"{filesystem.escape_glob(str(root))}/*")


def _parse_file_path(spark: SparkSession, root: str) -> tuple[Column, Column, Column]:
    """Parse the input file's symbol, date and part number. Unrecognized files get a null date."""
    fs, path = filesystem.resolve_hadoop_path(spark, str(root))
    depth = fs.makeQualified(path).toString().rstrip("/").count("/") + 1
    dir_name, file_name, part_name = (
        F.split_part("_metadata.file_path", F.lit("/"), F.lit(depth + n))
        for n in (1, 2, 3)
    )
    parsed_number = F.regexp_extract(part_name, r"\Apart-(\d+)\.parquet\z", 1).try_cast(
        "long"
    )
    part_number = F.when(part_name == "", 0).otherwise(parsed_number)
    return (
        _decode_symbol(dir_name),
        F.when(part_number >= 0, daily_file_date(dir_name, file_name)),
        part_number,
    )


def _list_files(spark: SparkSession, root: str, symbol_dirs: list[str]) -> DataFrame:
    """List each ``file`` with its symbol, date and part number, without opening it."""
    patterns = [*map(filesystem.escape_glob, symbol_dirs)]
    files = spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)
    listing = files.select(_FILE_PATH_COLUMN, *_parse_file_path(spark, root)).toDF(
        "file", "symbol", "date", "part"
    )
    # Coalesce because Spark sizes tasks as if it had to read the files, giving each only a few paths.
    return listing.coalesce(max(len(symbol_dirs), 1))


def list_archived_days(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``symbol`` and ``date`` of each daily file, using only the file listing."""
    files = _list_files(spark, root, _list_symbol_folders(spark, root))
    return files.select("symbol", "date").dropna().distinct()


def read_daily_files(
    spark: SparkSession,
    root: str,
    symbols: Sequence[str] | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Read standardized ticks from the daily files within the optional, inclusive date bounds.

    Files are pruned by the date in their name before being opened. A missing ``seq`` is derived
    from the file date and row order. Raises ``FileNotFoundError`` if a symbol has no directory.
    """
    if symbols is None:
        symbol_dirs = _list_symbol_folders(spark, root)
    else:
        symbol_dirs = [
            f"{root}/{_escape_name(symbol)}" for symbol in dict.fromkeys(symbols)
        ]
        if missing_dirs := [
            path for path in symbol_dirs if not filesystem.exists(spark, path)
        ]:
            raise FileNotFoundError(
                f"No such folder of daily files: {', '.join(missing_dirs)}"
            )

    # Parse file names in the listing; in the scan, Spark would reparse them for every tick.
    epoch_day = F.unix_date("date").cast("long")
    seq_offset = F.shiftleft(epoch_day, _DATE_SHIFT) + F.shiftleft("part", _PART_SHIFT)
    in_range = F.coalesce(date_within(F.col("date"), start, end), F.lit(False))
    files = _list_files(spark, root, symbol_dirs).withColumns(
        {"first": seq_offset, "wanted": in_range}
    )
    files = materialize(files.hint("rebalance"), "listing")
    num_included, num_excluded = files.agg(
        F.count_if("wanted"), F.count_if(~F.col("wanted"))
    ).first()
    # Prune files with the shorter of the include and exclude lists. Collecting it is safe because
    # Spark already holds the full listing to plan the scan.
    filter_files = (
        files.where(F.col("wanted") == (num_included <= num_excluded))
        .select("file")
        .collect()
    )
    path_filter = F.col(_FILE_PATH_COLUMN).isin([row.file for row in filter_files])
    ticks = (
        spark.read.schema(_READ_SCHEMA)
        .parquet(*map(filesystem.escape_glob, symbol_dirs), recursiveFileLookup=True)
        .where(path_filter if num_included <= num_excluded else ~path_filter)
        .withColumns(
            {"file": F.col(_FILE_PATH_COLUMN), "row": F.col("_metadata.row_index")}
        )
    )
    enriched = join_lookup(
        ticks, files.where("wanted"), ["file"], num_included, salt_by="row"
    )
    return standardize(enriched.withColumn("seq", F.expr("coalesce(seq, first + row)")))


def _split_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, str], pa.RecordBatch]]:
    """Split sorted batches wherever the symbol or the file name changes."""
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist() for name in _FILE_KEYS
        )
        for start, end in itertools.pairwise(sorted({0, *itertools.chain(*run_ends)})):
            chunk = batch.slice(start, end - start)
            yield tuple(
                chunk[name][0].as_py() for name in _FILE_KEYS
            ), chunk.drop_columns(_FILE_KEYS)


def _write_files(
    root_uri: str,
    omitted: list[str],
    stage: str | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write whole files or, given a ``stage`` prefix, this task's parts to staging directories."""
    fs, root = pyarrow.fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", root_uri))
    file_count = 0
    for (symbol, file_name), keyed_chunks in itertools.groupby(
        _split_by_file(batches), lambda p: p[0]
    ):
        parent_dir = f"{root}/{_escape_name(symbol)}"
        path = f"{parent_dir}/{_escape_name(file_name)}"
        if fs.get_file_info(path).type != pyarrow.fs.FileType.NotFound:
            continue
        if stage:
            parent_dir = f"{parent_dir}/{stage}{_escape_name(file_name)}"
            path = f"{parent_dir}/part-{TaskContext.get().partitionId():06}.parquet"
        fs.create_dir(parent_dir)
        # Each attempt writes to a hidden temp file, so a retried task never exposes a partial file.
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        chunks = (chunk.drop_columns(omitted) for _, chunk in keyed_chunks)
        first_chunk = next(chunks)
        with pq.ParquetWriter(temp_path, first_chunk.schema, filesystem=fs) as writer:
            for chunk in itertools.chain([first_chunk], chunks):
                writer.write_batch(chunk)
        fs.move(temp_path, path)
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _with_file_name(df: DataFrame) -> DataFrame:
    if "file_name" in df.columns:
        return df
    file_name = daily_file_name(F.col("symbol"), F.col("date"))
    return df.withColumn("file_name", file_name).drop("date")


def write_daily_files(
    df: DataFrame, root: str, keep_seq: bool = True, sizes: DataFrame | None = None
) -> int:
    """Write a snapshot or tick store rows as an archive; return the number of new files.

    Rows are sorted by ``seq``, which is dropped unless ``keep_seq`` is set. Existing files are
    skipped. Spark's writer doesn't support custom file names, so the tasks stream their rows out
    through Arrow, one batch at a time.

    Pass ``sizes``, with each file's row ``count``, to avoid an extra scan.
    """
    spark = df.sparkSession
    keys = _FILE_KEYS if "file_name" in df.columns else ["symbol", "date"]
    uri = filesystem.qualify_path(spark, str(root))
    drop_columns = [] if keep_seq else ["seq"]

    def write_partitions(partitioned: DataFrame, stage: str | None = None) -> int:
        # Sort by a hash first, because Spark compares the leading key's prefix before the full keys.
        sorted_df = _with_file_name(
            partitioned.sortWithinPartitions(F.xxhash64(*keys), *keys, "seq")
        )
        write_stats = sorted_df.mapInArrow(
            partial(_write_files, uri, drop_columns, stage), "files long"
        )
        return write_stats.agg(F.sum("files")).first()[0] or 0

    if sizes is None:
        sizes = materialize(df.groupBy(*keys).count(), "file-sizes")
    total_rows, max_file_rows = (
        sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    num_partitions = max(task_count(spark), total_rows // TASK_ROWS)
    if max_file_rows <= (row_limit := max_rows_per_task(spark, total_rows)):
        return write_partitions(df.repartition(num_partitions, *keys))

    # Each skewed key exceeds one task's share of rows, so there are fewer such keys than tasks.
    skewed_keys = sizes.where(F.col("count") > row_limit).select(*keys)
    file_count = write_partitions(
        df.join(F.broadcast(skewed_keys), keys, "left_anti").repartition(
            num_partitions, *keys
        )
    )
    skewed_df = materialize(
        df.join(F.broadcast(skewed_keys), keys, "left_semi"), "crowded-files"
    )
    # Use the row index as a tiebreaker, so range partitioning can split duplicates of one tick.
    skewed_df = skewed_df.withColumn("_copy", F.col("_metadata.row_index"))
    stage = f".{uuid.uuid4().hex}-"
    write_partitions(
        skewed_df.repartitionByRange(task_count(spark), *keys, "seq", "_copy").drop(
            "_copy"
        ),
        stage,
    )
    for symbol, file_name in _with_file_name(skewed_keys).collect():
        symbol_dir = f"{root}/{_escape_name(symbol)}"
        name = _escape_name(file_name)
        fs, staging_dir = filesystem.resolve_hadoop_path(
            spark, f"{symbol_dir}/{stage}{name}"
        )
        if fs.exists(staging_dir):
            if not fs.rename(
                staging_dir,
                filesystem.resolve_hadoop_path(spark, f"{symbol_dir}/{name}")[1],
            ):
                raise OSError(
                    f"The parts of {symbol_dir}/{name} could not be moved into place"
                )
            file_count += 1
    return file_count


def _with_file_date(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn(
        "date", daily_file_date(F.col("symbol"), F.col("file_name"))
    )


def daily_file_rows(snapshot: DataFrame) -> DataFrame:
    """Return the snapshot's rows with their file's ``date``, excluding unrecognized files."""
    # Parsing a file name costs more than reading a tick, so parse once per file.
    join_keys = ["symbol", "file_name"]
    file_dates = _with_file_date(
        materialize(snapshot.select(*join_keys).distinct(), "file-names")
    )
    ticks = join_lookup(
        snapshot.drop("date"), file_dates.dropna(), join_keys, salt_by="seq"
    )
    return ticks.select(
        "symbol", "date", "seq", naive_as_utc("time").alias("time"), *QUOTE_COLUMNS
    )


def latest_versions(snapshot: DataFrame) -> DataFrame:
    """Deduplicate ticks, keeping the latest file's version with its tick date and ``file_date``."""
    version = F.struct(F.col("date").alias("file_date"), "time", *QUOTE_COLUMNS)
    return (
        daily_file_rows(snapshot)
        .groupBy("seq", "symbol")
        .agg(F.max(version).alias("latest"))
        .select("symbol", "seq", "latest.*")
        .withColumn("date", date_of_millis())
    )


def build_file_catalog(snapshot: DataFrame) -> DataFrame:
    """Return each file's date (daily files only), row count, time range and date mismatch count."""
    daily_stats = snapshot.groupBy(
        "symbol", "file_name", date_of_millis().alias("tick_date")
    ).agg(
        F.count("*").alias("rows"),
        F.min("time_msc").alias("first"),
        F.max("time_msc").alias("last"),
    )
    date_mismatch = (F.col("tick_date") != F.col("date")).cast("long")
    return (
        _with_file_date(daily_stats)
        .groupBy("symbol", "file_name", F.col("date").alias("file_date"))
        .agg(
            F.sum("rows").alias("tick_rows"),
            F.timestamp_millis(F.min("first")).alias("first_tick"),
            F.timestamp_millis(F.max("last")).alias("last_tick"),
            F.sum(date_mismatch * F.col("rows")).alias("off_day_rows"),
        )
    )


def compact(snapshot: DataFrame, path: str) -> DataFrame:
    """Write deduplicated ticks by symbol and month, verify completeness and return the table."""
    ticks = (
        latest_versions(snapshot)
        .withColumn("month", F.trunc("date", "month"))
        .drop("date")
    )
    compacted = write_parquet(ticks, path, ["symbol", "month"]).fillna("", ["symbol"])
    expected_keys = daily_file_rows(snapshot).select("seq", "symbol").distinct()
    missing_count = expected_keys.join(
        compacted, expected_keys.columns, "left_anti"
    ).count()
    if missing_count:
        raise RuntimeError(
            f"{missing_count} ticks of the daily files are missing from {path}"
        )
    return compacted

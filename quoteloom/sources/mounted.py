"""Append many small partitions to a Parquet table on a local or mounted filesystem.

On these filesystems, Hadoop without its native library spawns a ``chmod`` process for every file,
checksum and directory, and the commit moves directories sequentially. That costs far more than
writing a symbol-day's rows, so the tasks write the same layout directly through Arrow.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom import filesystem
from quoteloom.runtime import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

# Spark's directory name placeholder for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BATCHES_PER_ROW_GROUP = 50
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_UNLIMITED_BYTES = str(2**31 - 1)
_SMALL_BATCH_ROWS = 100_000
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_KEY_TYPES = {"string", "date", "int", "bigint"}
_SUPPORTED_TYPES = _KEY_TYPES | {
    "boolean",
    "float",
    "double",
    "timestamp",
    "timestamp_ntz",
}


def can_write(rows: DataFrame, path: str, keys: Sequence[str]) -> bool:
    """Return whether ``path`` is local or mounted and Arrow stores all columns as Spark would.

    ``mapInArrow`` doesn't support column names that contain a dot or a backtick.
    """
    return filesystem.qualify_path(rows.sparkSession, path).startswith("file:") and all(
        dtype in (_KEY_TYPES if name in keys else _SUPPORTED_TYPES)
        and not re.search("[.`]", name)
        for name, dtype in rows.dtypes
    )


def _partition_dir_name(key: str, value: object) -> str:
    text = HIVE_DEFAULT_PARTITION if value in (None, "") else str(value)
    return f"{key}=" + _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match.group()):02X}", text
    )


def _split_by_partition(
    batches: Batches, keys: list[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        run_ends = (pc.run_end_encode(batch[key]).run_ends.to_pylist() for key in keys)
        for start, end in itertools.pairwise(sorted({0, *itertools.chain(*run_ends)})):
            dir_names = (
                _partition_dir_name(key, batch[key][start].as_py()) for key in keys
            )
            yield "/".join(dir_names), batch.slice(start, end - start)


def _open_parquet_writer(file: pa.NativeFile, schema: pa.Schema) -> pq.ParquetWriter:
    """Open a writer that dictionary-encodes only string columns.

    In a small file, numeric values repeat too rarely to justify building a dictionary.
    """
    string_columns = [
        field.name for field in schema if field.type in (pa.string(), pa.large_string())
    ]
    return pq.ParquetWriter(
        file, schema, use_dictionary=string_columns, store_schema=False
    )


def _write_staged_files(
    root: str, keys: list[str], only_new: bool, batches: Batches
) -> Batches:
    """Write one hidden staging file per partition; yield the file paths and any skipped rows."""
    staged_files = []
    for relative_path, keyed_chunks in itertools.groupby(
        _split_by_partition(batches, keys), lambda p: p[0]
    ):
        partition_dir = Path(root, relative_path)
        chunks = (chunk for _, chunk in keyed_chunks)
        if only_new and any(partition_dir.glob("[!._]*")):
            for chunk in chunks:
                yield chunk.append_column("_written", pa.nulls(len(chunk), pa.string()))
            continue
        partition_dir.mkdir(parents=True, exist_ok=True)
        path = partition_dir / f".part-{uuid.uuid4().hex}.snappy.parquet"
        first_chunk = next(chunks)
        schema = first_chunk.drop_columns(keys).schema
        chunks = itertools.chain([first_chunk], chunks)
        with pa.OSFile(str(path), "wb") as file, _open_parquet_writer(
            file, schema
        ) as writer:
            for row_group in itertools.batched(chunks, _BATCHES_PER_ROW_GROUP):
                writer.write_table(pa.Table.from_batches(row_group).drop_columns(keys))
        staged_files.append({"_written": str(path)})
    if staged_files:
        result_schema = first_chunk.schema.append(pa.field("_written", pa.string()))
        yield pa.RecordBatch.from_pylist(staged_files, result_schema)


def _commit_staged_files(batches: Batches) -> Batches:
    for batch in batches:
        for staged_path in map(Path, batch["_written"].to_pylist()):
            if not (final_path := staged_path.with_name(staged_path.name[1:])).exists():
                staged_path.rename(final_path)
        yield batch


@contextmanager
def _batch_by_row_count(rows: DataFrame, keys: Sequence[str]) -> Iterator[None]:
    """Disable Spark's per-row Arrow batch size check when the row limit already bounds the size.

    This holds when the only string columns are ``keys``, whose values fit in a directory name.
    """
    conf = rows.sparkSession.conf
    original_limit = conf.get(_BATCH_BYTES_CONF)
    has_narrow_rows = all(
        dtype != "string" or name in keys for name, dtype in rows.dtypes
    )
    is_bounded = (
        has_narrow_rows and 0 < int(conf.get(_BATCH_ROWS_CONF)) <= _SMALL_BATCH_ROWS
    )
    if not is_bounded or original_limit == _UNLIMITED_BYTES:
        yield
        return
    conf.set(_BATCH_BYTES_CONF, _UNLIMITED_BYTES)
    try:
        yield
    finally:
        conf.set(_BATCH_BYTES_CONF, original_limit)


def append_files(
    partitioned: DataFrame, path: str, keys: Sequence[str], only_new: bool
) -> DataFrame:
    """Append rows already grouped by partition key, and return the skipped rows.

    With ``only_new``, partitions that already have files are skipped. New files stay hidden until
    all are complete. Failed attempts are never committed, so retries don't duplicate rows.
    """
    fs, root = filesystem.resolve_hadoop_path(partitioned.sparkSession, path)
    root = fs.makeQualified(root).toUri().getPath()
    fields = (f"`{name}` {dtype}" for name, dtype in partitioned.dtypes)
    # Sort by a hash first, because Spark compares the leading key's prefix before the full keys.
    write_results = partitioned.sortWithinPartitions(
        F.xxhash64(*keys), *keys
    ).mapInArrow(
        partial(_write_staged_files, root, list(keys), only_new),
        ", ".join([*fields, "_written string"]),
    )
    with _batch_by_row_count(partitioned, keys):
        write_results = materialize(write_results, "written-files")
    staged_files = write_results.select("_written").dropna()
    staged_files.mapInArrow(_commit_staged_files, staged_files.schema).write.save(
        format="noop", mode="append"
    )
    return write_results.where("_written IS NULL").drop("_written")

"""Read WARC files into a DataFrame of records."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from quoteloom import filesystem
from quoteloom.llm.arrays import Batches
from quoteloom.llm.warc.format import (
    Fields,
    resolve_filesystem,
    parse_fields,
    parse_records,
    sha1_base32,
)

_BATCH_BYTES = 1 << 23
_BYTES_PER_HEADER = 1000
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "content_type": "content-type",
}
_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.list_(pa.string())),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _record_to_row(fields: Fields, block: bytes, payloads: bool) -> dict:
    record = {
        column: fields[name][0]
        for column, name in _HEADER_COLUMNS.items()
        if name in fields
    }
    record["concurrent_to"] = fields.get("warc-concurrent-to", [])
    content_type = record.get("content_type", "").lower()
    if content_type.startswith("application/warc-fields"):
        return record | {"fields": parse_fields(block.splitlines())}
    if content_type.startswith("application/http"):
        separator = _END_OF_HEADERS.search(block)
        record["http_head"], block = (
            block[: separator.start()].decode("latin-1"),
            block[separator.end() :],
        )
    if record.get("record_type") != "revisit":
        record |= {"payload_bytes": len(block), "payload_digest": sha1_base32(block)}
        record["payload"] = block if payloads else None
    return record


def _iter_file_records(uri: str, payloads: bool) -> Iterator[dict]:
    fs, path = resolve_filesystem(uri)
    with fs.open_input_stream(path) as file:
        try:
            for fields, block in parse_records(io.BufferedReader(file, 1 << 20)):
                yield {"file": uri, **_record_to_row(fields, block, payloads)}
        except (ValueError, OSError) as error:
            raise ValueError(f"The archive {uri} cannot be read: {error}") from error


def _read_files(batches: Batches, payloads: bool) -> Batches:
    records, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        for record in _iter_file_records(uri, payloads):
            records.append(record)
            buffered_bytes += _BYTES_PER_HEADER + len(record.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _SCHEMA)


def read_records(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``input_dir``, returning one row per record.

    Each file is streamed by a single task. Rows contain the main header fields, the ``http_head``
    or WARC ``fields``, and the size and base32 SHA-1 of the payload as read (null for revisits). If
    ``payloads`` is false, the ``payload`` column is null. A corrupt file fails the job with an error
    naming the file, and an empty directory returns an empty DataFrame.
    """
    files = spark.read.load(
        filesystem.escape_glob(input_dir),
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    read_partition = partial(_read_files, payloads=payloads)
    return files.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(_SCHEMA)
    )

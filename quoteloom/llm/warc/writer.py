"""Write pages to WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import datetime as dt
import gzip
import itertools
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom import filesystem
from quoteloom.llm.arrays import Batches, iter_text_blocks
from quoteloom.llm.relational import join_lookup, deduplicate_by_key, store
from quoteloom.llm.tables import drop_null_keys
from quoteloom.llm.warc.format import (
    format_fields,
    format_record,
    resolve_filesystem,
    sha1_base32,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class _CrawlContext:
    """Settings shared by all files written in one call.

    Record IDs are derived from ``name``, so they are stable across task retries.
    """

    folder: str
    name: uuid.UUID
    date: str
    file_bytes: int

    def _id(self, *parts: object) -> str:
        return f"<{uuid.uuid5(self.name, repr(parts)).urn}>"

    def _record(
        self, record_type: str, record_id: str, fields: dict, block: bytes
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
            **fields,
        }
        return gzip.compress(format_record(fields, block), compresslevel=1, mtime=0)

    def _capture(
        self, page_id: int, url: str, text: bytes, original: int
    ) -> Iterator[bytes]:
        uri = quote(url, safe=string.punctuation)
        response_id = self._id(page_id)
        host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
        common_fields = {"WARC-Target-URI": uri, "WARC-Concurrent-To": response_id}
        yield self._record(
            "request",
            self._id(page_id, "request"),
            {**common_fields, "Content-Type": "application/http;msgtype=request"},
            f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode(),
        )

        fields = {
            "WARC-Target-URI": uri,
            "WARC-Payload-Digest": f"sha1:{sha1_base32(text)}",
            "Content-Type": "application/http;msgtype=response",
        }
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(text),
        }
        http_headers = b"HTTP/1.1 200 OK\r\n" + format_fields(http_headers) + b"\r\n"
        if original == page_id:
            yield self._record("response", response_id, fields, http_headers + text)
        else:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": self._id(original),
            }
            yield self._record("revisit", response_id, fields, http_headers)

        yield self._record(
            "metadata",
            self._id(page_id, "metadata"),
            {**common_fields, "Content-Type": "application/warc-fields"},
            format_fields({"page-id": page_id}),
        )

    def _info(self, file_name: str) -> bytes:
        fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
        block = format_fields(
            {"software": "quoteloom", "format": "WARC File Format 1.1"}
        )
        return self._record("warcinfo", self._id(file_name), fields, block)

    def write(self, batches: Batches) -> Batches:
        """Stream a partition to temporary files, renaming each one once it is complete."""
        fs, folder = resolve_filesystem(self.folder)
        pages = (
            page for block in iter_text_blocks(batches) for page in block.to_pylist()
        )
        for file_index, first_page in enumerate(pages):
            file_name = (
                f"part-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
            )
            temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
            captures = 0
            with fs.open_output_stream(temp_path, None, buffer_size=1 << 20) as file:
                size = file.write(self._info(file_name))
                for page in itertools.chain([first_page], pages):
                    size += file.write(b"".join(self._capture(**page)))
                    captures += 1
                    if size >= self.file_bytes:
                        break
            fs.move(temp_path, f"{folder}/{file_name}")
            yield pa.record_batch(
                {"file": [file_name], "captures": [captures], "bytes": [size]}
            )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: dt.datetime | None = None,
    file_bytes: int = 10**9,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new directory and return the file list.

    Each page produces a request record, a response record and a metadata record holding its ID.
    Every record is a separate gzip member. Among pages with identical HTML, the one with the
    smallest ID gets the response record and the others get revisit records that refer to it.

    Null HTML is written as empty and a null URL as ``about:blank``. Duplicate IDs are archived
    once, keeping the HTML that sorts last, and rows with a null ID are dropped. Empty input
    produces an empty directory. Long pages are never truncated. Other columns are ignored.

    ``output_dir`` must be on a file system supported by both Spark and pyarrow.
    """
    spark = pages.sparkSession
    fs, path = filesystem.resolve_hadoop_path(spark, output_dir)
    if fs.exists(path):
        raise FileExistsError(f"{output_dir} exists already.")
    fs.mkdirs(path)

    pages = drop_null_keys(pages, "page_id").selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(url, 'about:blank') AS url",
        "binary(coalesce(html, '')) AS text",
    )
    pages = deduplicate_by_key(pages, "page_id").withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    digest_counts = pages.groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    )
    pages = join_lookup(
        pages, digest_counts.where("n > 1"), "digest", how="left", salt_by="page_id"
    )
    pages = pages.selectExpr(
        "page_id", "url", "text", "coalesce(first, page_id) AS original"
    )

    date = (
        (captured_at or dt.datetime.now())
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    crawl = _CrawlContext(
        filesystem.qualify_path(spark, output_dir), uuid.uuid4(), date, file_bytes
    )
    sorted_pages = pages.sortWithinPartitions("page_id")
    return store(
        sorted_pages.mapInArrow(crawl.write, "file string, captures long, bytes long"),
        "files",
    )

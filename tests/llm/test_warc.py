import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException

from quoteloom.llm import jobs
from quoteloom.llm.warc.captures import resolve_archived_pages, assemble_captures
from quoteloom.llm.warc.reader import read_records
from quoteloom.llm.warc.writer import write_archives
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    read_dataset_rows,
    drop_null_ids,
    random_text,
    collect_tuples,
)


def expected_pages(rows):
    first_id_by_payload, pages = {}, []
    for page_id, html in sorted(set(drop_null_ids(rows))):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        dedup_fields = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        pages.append((page_id, len(payload), digest, *dedup_fields))
    return pages


def to_pages_df(documents):
    # The second URL is crafted to test CRLF header injection.
    urls = r"array(NULL, 'http://example.org/é x\r\nWARC-Type: response', 'https://example.org')"
    pages = documents.withColumnsRenamed({"doc_id": "page_id", "text": "html"})
    return pages.selectExpr("*", f"{urls}[int(page_id % 3)] AS url")


def record(record_type, record_id, *headers, block=b""):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        *headers,
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"])
    return b"\r\n\r\n".join([header.encode(), block, b""])


def test_edge_case_pages_round_trip(spark, tmp_path, without_broadcasts):
    embedded_record = record("response", "inner", block=b"\r\n\r\n").decode()
    rows = make_edge_case_rows(
        [embedded_record, random_text(1, 300_000), *["<p>same</p>"] * 20]
    )
    output_dir = str(tmp_path / "an [odd] name")
    files = write_archives(
        to_pages_df(make_corpus(spark, rows)), output_dir, file_bytes=4000
    ).collect()
    assert len(files) > 3 and sum(file.captures for file in files) == len(
        set(drop_null_ids(rows))
    )

    captures = assemble_captures(read_records(spark, output_dir))
    assert collect_tuples(resolve_archived_pages(captures)) == expected_pages(rows)
    for capture in captures.collect():
        (request,), (metadata,), response = (
            capture.requests,
            capture.metadata,
            capture.response,
        )
        assert (
            request.target_uri == response.target_uri
            and request.http_head.startswith("GET /")
        )
        if response.record_type == "response":
            html = dict(rows)[int(metadata.fields["page-id"][0])]
            assert response.payload == (html or "").encode()
            assert response.declared_digest == f"sha1:{response.payload_digest}"

    first_member = zlib.decompressobj(31).decompress(
        open(f"{output_dir}/{files[0].file}", "rb").read()
    )
    assert first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert first_member.count(b"WARC-Type") == 1
    with pytest.raises(FileExistsError):
        write_archives(to_pages_df(make_corpus(spark, rows)), output_dir)


def test_assembles_captures_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    uncompressed_records = [
        record("warcinfo", "info"),
        record("request", "q1", "WARC-Concurrent-To: <r1>"),
        record(
            "response", "r2", "WARC-Concurrent-To: <q2>", "WARC-Concurrent-To:", " <m3>"
        ),
        record("metadata", "m2", "WARC-Concurrent-To: <q2>"),
        record("request", "lost", "WARC-Concurrent-To: <nowhere>"),
        record("revisit", "alone"),
    ]
    gzip_records = [
        record("response", "r1"),
        record("request", "q2"),
        record("metadata", "m3"),
        record(
            "metadata", "m1", "WARC-Concurrent-To: <r2>", "WARC-Concurrent-To: <r1>"
        ),
        uncompressed_records[1],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    id_columns = (
        f"{field}.record_id" for field in ("response", "requests", "metadata")
    )
    assert collect_tuples(captures, "capture_id", *id_columns) == [
        ("<alone>", "<alone>", [], []),
        ("<lost>", None, ["<lost>"], []),
        ("<r1>", "<r1>", ["<q1>"], ["<m1>"]),
        ("<r2>", "<r2>", ["<q2>"], ["<m2>", "<m3>"]),
    ]


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # Deliberately truncate the record.
    (tmp_path / "cut.warc").write_bytes(record("response", "r", block=b"x" * 50)[:-20])
    with pytest.raises(PythonException, match="cut.warc cannot be read"):
        read_records(spark, str(tmp_path)).collect()


def test_job_reads_back_every_page(spark, data_dirs):
    rows = read_dataset_rows(data_dirs["medium"], "pages", "page_id", "html")
    assert collect_tuples(
        jobs.warc_captures(spark, data_dirs["medium"])
    ) == expected_pages(rows)


def test_empty_input_produces_no_captures(spark, tmp_path):
    assert write_archives(
        to_pages_df(make_corpus(spark, [])), f"{tmp_path}/none"
    ).isEmpty()
    assert resolve_archived_pages(
        assemble_captures(read_records(spark, f"{tmp_path}/none"))
    ).isEmpty()

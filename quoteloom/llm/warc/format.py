"""WARC record serialization and parsing, and filesystem resolution for archive URIs."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow.fs

Fields = dict[str, list[str]]


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow filesystem and path for direct access from a task."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = format_fields({**fields, "Content-Length": len(block)})
    return b"".join([b"WARC/1.1\r\n", header, b"\r\n", block, b"\r\n\r\n"])


def parse_fields(lines: Iterable[bytes]) -> Fields:
    """Parse fields up to the first empty line, lowercasing names and joining folded lines."""
    fields: Fields = {}
    values = None
    for line in lines:
        if not (text := line.decode(errors="replace").rstrip("\r\n")):
            break
        if text[0] in " \t" and values:
            values[-1] = f"{values[-1]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            values = fields.setdefault(name.strip().lower(), [])
            values.append(value.strip())
    return fields


def parse_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's header fields and content block. Raise ``ValueError`` on corrupt input."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record should begin at {line[:40]!r}")
        fields = parse_fields(stream)
        length = fields.get("content-length", [""])[0]
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"the record {fields.get('warc-record-id')} is incomplete")
        yield fields, block

"""Executor-side I/O for a single WARC archive: writing, normalising and range reads.

Files are accessed through Arrow file systems. Each is written under a hidden temporary name and renamed on
completion, so failed or retried tasks never expose partial output to readers.
"""

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote, urlparse

from pyarrow import fs

from kerbline.functions.vectors import register_pickle_by_value

register_pickle_by_value(__name__)

INDEX_SUFFIX = ".index.json"

# The WARC 1.1 profile for a revisit record whose payload is identical to that of another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_BUFFER_BYTES = 2**20
_MAX_LINE_BYTES = 2**24
_ESCAPED_CONTROLS = {code: quote(chr(code)) for code in range(0x21)}


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    scheme = urlparse(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), urlparse(path).path if scheme else path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record or, if `refers_to` is set, a revisit of that page with an HTTP header but no payload."""
    digest = payload_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (url or "about:blank").translate(_ESCAPED_CONTROLS),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE}
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def write_gzip_stream(path: str, records: Iterable[bytes], level: int) -> None:
    """Write records as a single gzip stream."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    with _atomic_write(path) as archive:
        for record in records:
            archive.write(compressor.compress(record))
        archive.write(compressor.flush())


def normalise_archive(source: str, folder: str, level: int) -> tuple[str, int]:
    """Copy an archive to `folder` with one gzip member per record and an index; return its path and record count.

    The source is decompressed in a single streaming pass, without buffering whole records in memory.
    """
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    file_system, fs_path = resolve_file_system(source)
    offset = record_count = 0
    with (
        file_system.open_input_stream(fs_path, compression=None) as compressed,
        _atomic_write(f"{folder}/{name}{INDEX_SUFFIX}") as index,
        _atomic_write(f"{folder}/{name}") as archive,
    ):
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=compressed, mode="rb"), _BUFFER_BYTES
        )
        while header := _read_header(stream):
            fields, compressor = _parse_header_fields(header), zlib.compressobj(
                level, wbits=_GZIP_WBITS
            )
            length = archive.write(compressor.compress(header))
            for chunk in _read_block(stream, int(fields["content-length"])):
                length += archive.write(compressor.compress(chunk))
            length += archive.write(
                compressor.compress(_BLANK_LINE) + compressor.flush()
            )
            entry = {"archive": name, "offset": offset, "length": length}
            entry |= {
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            offset, record_count = offset + length, record_count + 1
    return f"{folder}/{name}", record_count


def read_members(path: str, offsets: list[int], lengths: list[int]) -> Iterator[dict]:
    """Yield the records at the given ascending offsets of a normalised archive, using a single range read."""
    file_system, fs_path = resolve_file_system(path)
    with file_system.open_input_file(fs_path) as archive:
        buffer = memoryview(
            archive.read_at(offsets[-1] + lengths[-1] - offsets[0], offsets[0])
        )
    for offset, length in zip(offsets, lengths, strict=True):
        yield _parse_record(
            zlib.decompress(buffer[offset - offsets[0] :][:length], _GZIP_WBITS)
        )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    file_system, fs_path = resolve_file_system(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its trailing blank line; return empty bytes at EOF."""
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {line[:40]!r}")
    lines = [line]
    while line.strip():
        if not (line := stream.readline(_MAX_LINE_BYTES)):
            raise EOFError("the archive ends inside a record's header")
        lines.append(line)
    return b"".join(lines)


def _read_block(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length > 0:
        if not (chunk := stream.read(min(length, _BUFFER_BYTES))):
            raise EOFError("the archive ends inside a record")
        length -= len(chunk)
        yield chunk


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    pairs = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip(" \t\r") for name, _, value in pairs}


def _parse_record(record: bytes) -> dict:
    header = _read_header(io.BytesIO(record))
    fields = _parse_header_fields(header)
    payload = record[len(header) : -len(_BLANK_LINE)]
    declared_length = ""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
        declared_length = _parse_header_fields(http_header).get("content-length", "")
    metadata = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
    }
    if metadata["record_type"] != "revisit":
        payload_metadata = {
            "payload_bytes": len(payload),
            "payload_digest": payload_digest(payload),
        }
        return metadata | payload_metadata | {"payload": payload}
    return metadata | {
        "payload_bytes": int(declared_length) if declared_length.isdecimal() else None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
    }

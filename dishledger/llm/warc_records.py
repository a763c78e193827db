"""Serialize and parse WARC 1.1 records, either uncompressed or with one gzip member per record."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_MAX_HEADER_BYTES, _READ_BYTES = 1 << 20, 8 << 10

# The standard WARC profile for identical-payload revisits, and the placeholder for a null URL.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"


class CorruptArchiveError(ValueError):
    """Raised when following the record chain from the start of a file leads to an invalid record."""


class WarcRecord(NamedTuple):
    """A parsed record. `payload` is the content block without any HTTP headers, and missing fields are None."""

    record_type: str | None
    record_id: str | None
    refers_to: str | None
    page_id: int | None
    url: str | None
    date: str | None
    declared_digest: str | None
    payload: bytes


def format_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    date: str,
    original_id: int | None = None,
    digest: str | None = None,
) -> bytes:
    """Serialize a response record, or a revisit of page `original_id` whose payload has the SHA-256 `digest`.

    Spaces and control characters in `url` are percent-encoded.
    """
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": (
            _PLACEHOLDER_URL
            if url is None
            else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        ),
        "WARC-Payload-Digest": f"sha256:{digest or hashlib.sha256(payload).hexdigest()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        block += b"\r\nContent-Length: %d%s%s" % (len(payload), _BLANK_LINE, payload)
    else:
        block += _BLANK_LINE
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original_id),
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def compress_gzip_member(record: bytes, level: int) -> bytes:
    return zlib.compress(record, level, _GZIP_WBITS)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a scheme-qualified Spark path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


class ArchiveRange:
    """An archive's byte range from `start` up to `stop`, prefetched in one read. Records may extend past `stop`."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._stop = stop
        self._is_gzip = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._held = file.read_at(min(stop + _READ_BYTES, self._size) - start, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset of each candidate record and the offset where its successor would start."""
        for match in re.finditer(
            re.escape(_GZIP_MAGIC if self._is_gzip else _MAGIC), self._held
        ):
            offset = self._start + match.start()
            if offset < self._stop:
                end = (
                    self._inflate(offset)[1]
                    if self._is_gzip
                    else self._declared_end(offset)
                )
                if end is not None:
                    yield offset, end

    def records(self) -> Iterator[tuple[int, WarcRecord]]:
        """Yield (offset, record) for the record at `start` and each subsequent one that begins before `stop`."""
        offset = self._start
        while offset < min(self._stop, self._size):
            content, end = self._inflate(offset) if self._is_gzip else self._cut(offset)
            if (
                end is None
                or _parse_record_length(content) != len(content)
                or not content.endswith(_BLANK_LINE)
            ):
                raise CorruptArchiveError(f"No whole record at offset {offset}")
            yield offset, _parse_record(content)
            offset = end

    def _read(self, offset: int, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self._size - offset)
        buffer_offset = offset - self._start
        return (
            self._held[buffer_offset : buffer_offset + num_bytes]
            if buffer_offset + num_bytes <= len(self._held)
            else self._file.read_at(num_bytes, offset)
        )

    def _declared_end(self, offset: int) -> int | None:
        prefix = self._read(offset, _READ_BYTES)
        length = _parse_record_length(
            prefix if _BLANK_LINE in prefix else self._read(offset, _MAX_HEADER_BYTES)
        )
        return offset + length if length and offset + length <= self._size else None

    def _cut(self, offset: int) -> tuple[bytes, int | None]:
        end = self._declared_end(offset)
        return (b"", None) if end is None else (self._read(offset, end - offset), end)

    def _inflate(self, offset: int) -> tuple[bytes, int | None]:
        """Decompress the gzip member at `offset`. Return its content and end offset (None if invalid or truncated)."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        decompressed_chunks = []
        read_size = _READ_BYTES
        while not decompressor.eof:
            chunk = self._read(offset, read_size)
            try:
                decompressed_chunks.append(decompressor.decompress(chunk))
            except zlib.error:
                return b"", None
            if not chunk:
                return b"", None
            offset = offset + len(chunk)
            read_size = min(2 * read_size, _MAX_HEADER_BYTES)
        return b"".join(decompressed_chunks), offset - len(decompressor.unused_data)


def _make_record_id(page_id: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def _parse_record_length(start: bytes) -> int | None:
    """Return the total record length implied by the leading bytes `start`, or None if there is no valid header."""
    header_end = start.find(_BLANK_LINE) + len(_BLANK_LINE)
    length_match = (
        _CONTENT_LENGTH_PATTERN.search(start, 0, header_end)
        if start.startswith(_MAGIC)
        else None
    )
    return length_match and header_end + int(length_match[1]) + len(_BLANK_LINE)


def _parse_record(content: bytes) -> WarcRecord:
    header, _, block = content[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    url = fields.get("warc-target-uri")
    page_id = fields.get("page-id")
    return WarcRecord(
        record_type=fields.get("warc-type"),
        record_id=fields.get("warc-record-id"),
        refers_to=fields.get("warc-refers-to"),
        page_id=None if page_id is None else int(page_id),
        url=None if url == _PLACEHOLDER_URL else url,
        date=fields.get("warc-date"),
        declared_digest=fields.get("warc-payload-digest"),
        payload=(
            block.partition(_BLANK_LINE)[2]
            if "application/http" in fields.get("content-type", "")
            else block
        ),
    )

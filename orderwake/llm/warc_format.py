"""WARC records and their Zstandard framing, as specified by the International Internet Preservation Consortium.

An archive may begin with a skippable frame containing a compression dictionary. Each subsequent Zstandard frame is
one record, and all other skippable frames are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers for Zstandard skippable frames; one of them identifies a WARC dictionary frame.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
BLANK_LINE = b"\r\n\r\n"

MAX_DICTIONARY_BYTES = 16 << 20
MAX_RECORD_BYTES = 1 << 30
# A single read can decompress to about 32,000 times its size before the record size limit is checked.
READ_BYTES = 4096


class WarcError(ValueError):
    """Raised when a frame or record is malformed."""


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a WARC record from its headers and content block, adding ``Content-Length``."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def read_records(
    file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[dict]:
    """Stream an archive one record at a time, yielding the frame ``offset`` with the parsed record or an ``error``.

    Continues after an invalid record, but stops at a corrupt frame because the next frame can't be located reliably.
    """
    reader = _FrameReader(file)
    try:
        for content in reader.unpack(max_record_bytes):
            try:
                yield {"offset": reader.start, **parse_record(content)}
            except WarcError as error:
                yield {"offset": reader.start, "error": str(error)}
    except (WarcError, zstandard.ZstdError) as error:
        yield {"offset": reader.start, "error": f"damaged frame: {error}"}


def parse_record(content: bytes) -> dict:
    """Parse ``content``, which must be exactly one record, into ``headers``, ``http_headers`` and ``payload``.

    Header names are lowercased. For non-HTTP records, the payload is the entire content block.
    """
    raw_headers, separator, rest = content.partition(BLANK_LINE)
    version, *lines = raw_headers.split(b"\r\n")
    if not separator or version not in VERSIONS:
        raise WarcError("no WARC header")
    headers = _fields(lines, strict=True)
    if missing := [name for name in MANDATORY_FIELDS if not headers.get(name)]:
        raise WarcError(f"no {missing[0]} field")
    if headers["content-length"].lstrip("0") != str(len(rest) - len(BLANK_LINE)).lstrip(
        "0"
    ):
        raise WarcError("content-length is not the length of the block")
    if not rest.endswith(BLANK_LINE):
        raise WarcError("no blank line after the block")

    payload = rest[: -len(BLANK_LINE)]
    http_headers = {}
    _verify_digest(headers, "warc-block-digest", payload)
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = payload.partition(BLANK_LINE)
        http_headers = _fields(raw_http_headers.split(b"\r\n")[1:], strict=False)
    is_partial = (
        headers["warc-type"] == "revisit"
        or {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    if not is_partial and "transfer-encoding" not in http_headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return {"headers": headers, "http_headers": http_headers, "payload": payload}


def _fields(lines: list[bytes], strict: bool) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields, name = {}, None
    for line in (raw.decode(errors="replace") for raw in lines):
        key, colon, value = line.partition(":")
        if name and line[:1] in (" ", "\t"):
            fields[name] += f" {line.strip()}"
        elif colon and key.strip():
            name = key.strip().lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
        elif strict:
            raise WarcError("a header line is no field")
    return fields


def _verify_digest(headers: dict[str, str], field: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise WarcError(f"{field} does not match")


class _FrameReader:
    """Reads Zstandard frames from a stream. ``start`` is the byte offset of the current frame."""

    def __init__(self, file: BinaryIO):
        self.start = 0
        self._file = file
        self._buffer = b""
        self._position = 0

    def unpack(self, max_bytes: int) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        while header := self._peek(8):
            self.start = self._position - len(self._buffer)
            if len(header) < 8:
                raise WarcError("the archive ends inside it")
            magic, size = struct.unpack("<II", header)
            if magic == zstandard.MAGIC_NUMBER:
                yield self._decompress(decompressor, max_bytes)
            elif magic == DICTIONARY_MAGIC:
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(self._dictionary(size))
                )
            elif magic in SKIPPABLE_MAGICS:
                for bytes_skipped in range(0, 8 + size, READ_BYTES):
                    self._take(min(READ_BYTES, 8 + size - bytes_skipped))
            else:
                raise WarcError("unknown magic number")

    def _dictionary(self, size: int) -> bytes:
        if self.start or size > MAX_DICTIONARY_BYTES:
            raise WarcError("a dictionary is too large or does not lead the archive")
        self._take(8)
        if size >= 4 and self._peek(4) == zstandard.FRAME_HEADER:
            return self._decompress(zstandard.ZstdDecompressor(), MAX_DICTIONARY_BYTES)
        return self._take(size)

    def _decompress(
        self, decompressor: zstandard.ZstdDecompressor, max_bytes: int
    ) -> bytes:
        decoder = decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            content += decoder.decompress(
                self._take(max(len(self._peek(READ_BYTES)), 1))
            )
            if len(content) > max_bytes:
                raise WarcError(f"it holds more than {max_bytes} bytes")
        self._buffer = decoder.unused_data + self._buffer
        return bytes(content)

    def _peek(self, size: int) -> bytes:
        while len(self._buffer) < size and (
            chunk := self._file.read(max(READ_BYTES, size - len(self._buffer)))
        ):
            self._buffer += chunk
            self._position += len(chunk)
        return self._buffer[:size]

    def _take(self, size: int) -> bytes:
        if len(data := self._peek(size)) < size:
            raise WarcError("the archive ends inside it")
        self._buffer = self._buffer[size:]
        return data

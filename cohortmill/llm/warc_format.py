"""The `.warc.zst` file format: a skippable frame with the dictionary, then one Zstandard frame per WARC record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Zstandard magic numbers for a frame, a dictionary, and the skippable frame that WARC reserves for the dictionary.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"
DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
SKIPPABLE_FRAME = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18(.{4})", re.DOTALL)

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
EMPTY_LINE = b"\r\n\r\n"

_READ_BYTES = 8192


class InvalidRecord(ValueError):
    """The bytes at an archive offset are not a single well-formed WARC record."""


class Record(NamedTuple):
    """A parsed WARC record: headers keyed by lowercase name, the HTTP header section (if any), and the payload."""

    headers: dict[str, str]
    http_head: bytes
    payload: bytes


def serialize(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and content length and omitting headers set to None."""
    digest = hashlib.sha256(block).hexdigest()
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    lines = [
        VERSIONS[-1],
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return b"".join(["\r\n".join(lines).encode(), EMPTY_LINE, block, EMPTY_LINE])


def dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed


def read_records(stream: BinaryIO) -> Iterator[tuple[int, Record | InvalidRecord]]:
    """Yield the offset and the parsed record or error for each frame of a seekable archive.

    Only one record is in memory at a time. After a corrupt frame, reading resumes at the next frame's magic number.
    """
    try:
        decompressor = zstandard.ZstdDecompressor(_read_dictionary(stream))
    except (InvalidRecord, zstandard.ZstdError) as error:
        yield 0, InvalidRecord(f"unreadable dictionary: {error}")
        return
    while frame_header := _peek(stream, 8):
        offset = stream.tell()
        try:
            if SKIPPABLE_FRAME.fullmatch(frame_header):
                _read_skippable(stream)
                continue
            content = _read_frame(stream, decompressor)
        except (InvalidRecord, zstandard.ZstdError) as error:
            yield offset, InvalidRecord(f"damaged frame: {error}")
            _seek_next_frame(stream, offset + 1)
            continue
        try:
            yield offset, parse(content)
        except InvalidRecord as error:
            yield offset, error


def parse(content: bytes) -> Record:
    """Parse `content` as exactly one WARC record, validating its mandatory headers, content length and digests."""
    raw_headers, _, rest = content.partition(EMPTY_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in VERSIONS:
        raise InvalidRecord(f"unknown version line {version[:20]!r}")
    if not all(":" in line for line in lines):
        raise InvalidRecord("a header line has no colon")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
        raise InvalidRecord(f"missing headers: {', '.join(missing)}")
    if not rest.endswith(EMPTY_LINE):
        raise InvalidRecord("the record does not end in two line breaks")
    block = rest[: -len(EMPTY_LINE)]
    if not re.fullmatch(f"0*{len(block)}", headers["content-length"]):
        raise InvalidRecord(
            f"Content-Length is {headers['content-length']}, but the block has {len(block)} bytes"
        )

    http_head, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(EMPTY_LINE)
    _check_digest(headers, "warc-block-digest", block)
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_head, payload)


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify `content` against the hex or base32 digest in header `name`. Unsupported algorithms are skipped."""
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise InvalidRecord(f"{name} does not match")


def _read_dictionary(stream: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    if _peek(stream, 4) != DICTIONARY_FRAME_MAGIC:
        return None
    content = _read_skippable(stream)
    if content.startswith(FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    if not content.startswith(DICTIONARY_MAGIC):
        raise InvalidRecord("the leading frame holds no dictionary")
    return zstandard.ZstdCompressionDict(content)


def _read_skippable(stream: BinaryIO) -> bytes:
    if header_match := SKIPPABLE_FRAME.fullmatch(stream.read(8)):
        (size,) = struct.unpack("<I", header_match[1])
        if len(content := stream.read(size)) == size:
            return content
    raise InvalidRecord("the archive ends inside a skippable frame")


def _read_frame(stream: BinaryIO, decompressor: zstandard.ZstdDecompressor) -> bytes:
    decoder, parts = decompressor.decompressobj(), []
    while not decoder.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise InvalidRecord("the archive ends inside a frame")
        parts.append(decoder.decompress(chunk))
    stream.seek(stream.tell() - len(decoder.unused_data))
    return b"".join(parts)


def _seek_next_frame(stream: BinaryIO, position: int) -> None:
    while True:
        stream.seek(position)
        chunk = stream.read(_READ_BYTES)
        if FRAME_MAGIC in chunk:
            stream.seek(position + chunk.index(FRAME_MAGIC))
        if FRAME_MAGIC in chunk or len(chunk) < _READ_BYTES:
            return
        position += _READ_BYTES - len(FRAME_MAGIC)


def _peek(stream: BinaryIO, size: int) -> bytes:
    position = stream.tell()
    content = stream.read(size)
    stream.seek(position)
    return content

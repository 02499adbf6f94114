"""WARC 1.1 records in Zstandard files, per the IIPC specification: a dictionary frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a Zstandard frame, the sixteen skippable frame types, and the skippable dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

# Supported WARC versions and the headers required on every record.
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")

DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
_RUN_LENGTH_BLOCK = 1
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_HEADER = re.compile(r"([!-9;-~]+):(.*)")


class WarcError(ValueError):
    """An archive or one of its records is malformed."""


class Record(NamedTuple):
    """A parsed record: headers keyed by lower-case name, and the block split into optional HTTP head and payload."""

    headers: dict[str, str]
    http_head: bytes | None
    payload: bytes
    payload_digest: str | None


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest of the content in the conventional WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record from its headers and block, adding the ``Content-Length`` header."""
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def parse_record(content: bytes) -> Record:
    """Parse exactly one record, validating its version, headers, length and digests."""
    head, _, rest = content.partition(BLANK_LINE)
    headers = _parse_headers(head.decode(errors="replace"))
    block = rest.removesuffix(BLANK_LINE)
    declared_length = headers["content-length"]
    if (
        not rest.endswith(BLANK_LINE)
        or not declared_length
        or declared_length.lstrip("0") != str(len(block)).lstrip("0")
    ):
        raise WarcError(
            f"Content-Length is {declared_length}, but {len(rest)} bytes follow the headers"
        )
    http_head, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
    _verify_digest(headers, "warc-block-digest", block)
    is_complete = headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    is_unencoded = b"transfer-encoding" not in (http_head or b"").lower()
    digest = _verify_digest(
        headers,
        "warc-payload-digest",
        payload if is_complete and is_unencoded else None,
    )
    return Record(headers, http_head, payload, digest)


def _parse_headers(head: str) -> dict[str, str]:
    version, *lines = _FOLDED_LINE.sub(" ", head).split("\r\n")
    if version not in VERSIONS:
        raise WarcError(f"unknown version {version[:20]!r}")
    headers = {}
    for line in lines:
        if not (field := _HEADER.fullmatch(line)):
            raise WarcError(f"malformed header {line[:80]!r}")
        name, value = field[1].lower(), field[2].strip(" \t")
        if name in headers and name in MANDATORY_HEADERS:
            raise WarcError(f"repeated header {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in MANDATORY_HEADERS if name not in headers]:
        raise WarcError(f"missing header {', '.join(missing)}")
    try:
        datetime.fromisoformat(headers["warc-date"])
    except ValueError:
        raise WarcError(f"malformed date {headers['warc-date'][:40]!r}") from None
    return headers


def _verify_digest(
    headers: Mapping[str, str], name: str, content: bytes | None
) -> str | None:
    """Return a header's base16 or base32 digest as a hex string, verifying it against ``content`` if provided."""
    algorithm, _, encoded = headers.get(name, "").lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content or b"").hexdigest()
    try:
        encoded = encoded.rstrip("=")
        digest = (
            encoded
            if len(encoded) == len(actual)
            else base64.b32decode(encoded + -len(encoded) % 8 * "=", True).hex()
        )
    except ValueError:
        raise WarcError(f"malformed {name}") from None
    if content is not None and digest != actual:
        raise WarcError(f"{name} does not match the content")
    return digest


def compress_archive(records: Sequence[bytes]) -> Iterator[bytes]:
    """Yield an archive's frames. The dictionary is trained on evenly spaced records, or omitted if too few exist."""
    step = sum(map(len, records)) // _TRAINING_BYTES + 1
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(records[::step]), k=256, d=8
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        yield struct.pack(
            "<II", DICTIONARY_MAGIC, len(compressed_dict)
        ) + compressed_dict
    yield from map(
        zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress,
        records,
    )


def read_archive(
    stream: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield each record, or its error, with the offset of its frame. Only one record is in memory at a time.

    A corrupt record does not affect the next. Reading stops at a corrupt dictionary or invalid or truncated framing.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        for magic, frame in _iter_frames(stream, max_record_bytes):
            if magic == DICTIONARY_MAGIC:
                if offset:
                    raise WarcError("a dictionary frame that does not lead the archive")
                decompressor = _build_decompressor(frame[8:], max_record_bytes)
            elif magic == FRAME_MAGIC:
                try:
                    yield offset, parse_record(
                        _decompress(decompressor, frame, max_record_bytes)
                    )
                except (WarcError, zstandard.ZstdError) as error:
                    yield offset, WarcError(error)
            offset += len(frame)
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(error)


def _build_decompressor(
    dict_bytes: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dict_bytes.startswith(zstandard.FRAME_HEADER):
        dict_bytes = _decompress(zstandard.ZstdDecompressor(), dict_bytes, max_bytes)
    dictionary = zstandard.ZstdCompressionDict(
        dict_bytes, dict_type=zstandard.DICT_TYPE_FULLDICT
    )
    return zstandard.ZstdDecompressor(dict_data=dictionary)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError(f"a frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _iter_frames(stream: BinaryIO, max_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield each frame's magic number and bytes, using block headers to find its end without decompressing it."""
    frame = bytearray()

    def read_into_frame(size: int) -> bytes:
        if len(frame) + size > max_bytes:
            raise WarcError(f"a frame holds more than {max_bytes} bytes")
        if len(data := stream.read(size)) < size:
            raise WarcError("the archive ends inside a frame")
        frame.extend(data)
        return data

    while magic_bytes := stream.read(4):
        frame[:] = magic_bytes
        magic = int.from_bytes(magic_bytes, "little")
        if magic in SKIPPABLE_MAGICS:
            read_into_frame(int.from_bytes(read_into_frame(4), "little"))
        elif magic == FRAME_MAGIC:
            read_into_frame(
                zstandard.frame_header_size(magic_bytes + read_into_frame(1)) - 5
            )
            has_checksum = zstandard.get_frame_parameters(bytes(frame)).has_checksum
            is_last = False
            while not is_last:
                block_header = int.from_bytes(read_into_frame(3), "little")
                is_last = block_header & 1
                block_type = block_header >> 1 & 3
                block_size = block_header >> 3
                read_into_frame(1 if block_type == _RUN_LENGTH_BLOCK else block_size)
            read_into_frame(4 * has_checksum)
        else:
            raise WarcError("not a Zstandard frame")
        yield magic, bytes(frame)

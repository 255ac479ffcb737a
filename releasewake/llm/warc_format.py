"""Serialize and parse WARC 1.1 records and their Zstandard container (``.warc.zst``).

A file starts with a skippable frame containing the compression dictionary. Each record follows in
its own frame, so it can be read independently given its offset and the dictionary.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping

import zstandard

from releasewake.llm.dictionaries import create_decompressor

# Magic numbers for the dictionary frame and for padding frames, which readers should skip.
DICTIONARY_MAGIC = 0x184D2A5D
PADDING_MAGIC = 0x184D2A50

_SKIPPABLE_HEADER, _SKIPPABLE_BYTES = "<II", 8
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_BLOCK_HEADER_BYTES = 3
_RUN_BLOCK = 1
_CHECKSUM_BYTES = 4


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_headers = "\r\n".join(
        [_VERSION, *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return b"".join([raw_headers, _BLANK_LINE, block, _BLANK_LINE])


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into headers, keyed by lowercase name, and body."""
    raw_headers, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record. This is the inverse of `serialize_record`, with lowercase header names."""
    headers, body = split_message(record)
    length = int(headers.get("content-length", -1))
    if not record.startswith(b"WARC/") or length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError("A frame does not hold exactly one WARC record.")
    return headers, body[:length]


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    """Wrap content in a frame that Zstandard decoders skip."""
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def read_records(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's offset, compressed size and content. Raise if the file is corrupt."""
    decompressor, offset = create_decompressor(b""), 0
    while offset < len(archive):
        magic, length = struct.unpack_from(_SKIPPABLE_HEADER, archive, offset)
        is_skippable = magic & ~0xF == PADDING_MAGIC
        size = (
            _SKIPPABLE_BYTES + length if is_skippable else _frame_size(archive[offset:])
        )
        frame = archive[offset : offset + size]
        if len(frame) < size:
            raise ValueError("The archive is cut off.")
        if magic == DICTIONARY_MAGIC:
            dictionary = bytes(frame[_SKIPPABLE_BYTES:])
            is_compressed = dictionary.startswith(zstandard.FRAME_HEADER)
            decompressor = create_decompressor(
                zstandard.decompress(dictionary) if is_compressed else dictionary
            )
        elif not is_skippable:
            yield offset, size, decompressor.decompress(frame)
        offset += size


def _frame_size(data: memoryview) -> int:
    """Compute the first frame's size by scanning its block headers (RFC 8878, section 3.1.1)."""
    end = zstandard.frame_header_size(data)
    is_last = False
    while not is_last and end <= len(data):
        header = int.from_bytes(data[end : end + _BLOCK_HEADER_BYTES], "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        end += _BLOCK_HEADER_BYTES + (1 if block_type == _RUN_BLOCK else block_size)
    return end + _CHECKSUM_BYTES * zstandard.get_frame_parameters(data).has_checksum

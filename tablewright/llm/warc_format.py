"""Serialize and parse WARC 1.1 records and Zstandard archive frames (``.warc.zst``).

An archive starts with its dictionary in a skippable frame. Each record is compressed in a separate
frame, so random access requires only the record's offset and the dictionary.
"""

import struct
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import zstandard

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Magic numbers for skippable frames, one of which identifies the dictionary frame.
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"

# An empty skippable frame, which readers ignore.
EMPTY_FRAME = struct.pack(_SKIPPABLE_HEADER, _SKIPPABLE_MAGICS[0], 0)

_RLE_BLOCK_TYPE = 1
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_DOUBLE_CRLF = b"\r\n\r\n"


def format_record(page: Mapping, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if ``original`` is set."""
    original = page["original"]
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    ).encode() + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, page["digest"])
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF
    )


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def _record_id(page: Mapping, digest: str) -> str:
    """Build a deterministic record id so tasks can reference records written by other tasks."""
    name = f"{page['page_id']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields, keyed by lowercase name, and the payload without HTTP headers."""
    header, _, body = record.partition(_DOUBLE_CRLF)
    version, *lines = header.decode().split("\r\n")
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in parts}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _DOUBLE_CRLF:
        raise ValueError("a frame does not hold exactly one WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, (
        body[:length].partition(_DOUBLE_CRLF)[2] if is_http else body[:length]
    )


def dictionary_frame(dictionary: bytes) -> bytes:
    """Return an archive's leading dictionary frame, or empty bytes if there is no dictionary."""
    content = zstandard.compress(dictionary)
    header = struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_MAGIC, len(content))
    return header + content if dictionary else b""


def read_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record frame's offset, compressed length and content. Raise on corrupt data."""
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(archive):
        magic, size = struct.unpack_from(_SKIPPABLE_HEADER, archive, offset)
        is_skippable = magic in _SKIPPABLE_MAGICS
        declared_end = offset + struct.calcsize(_SKIPPABLE_HEADER) + size
        end = declared_end if is_skippable else _frame_end(archive, offset)
        if end > len(archive):
            raise ValueError("the archive ends inside a frame")
        if magic == _DICTIONARY_MAGIC:
            content = bytes(archive[end - size : end])
            if content.startswith(zstandard.FRAME_HEADER):
                content = (
                    zstandard.ZstdDecompressor().decompressobj().decompress(content)
                )
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        elif not is_skippable:
            yield offset, end - offset, decompressor.decompress(archive[offset:end])
        offset = end


def _frame_end(archive: memoryview, offset: int) -> int:
    """Find a frame's end by scanning its block headers, as its compressed length is not stored."""
    has_checksum = zstandard.get_frame_parameters(archive[offset:]).has_checksum
    offset += zstandard.frame_header_size(archive[offset:])
    is_last = False
    while not is_last and offset <= len(archive):
        header = int.from_bytes(archive[offset : offset + 3], "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        offset += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
    return offset + 4 * has_checksum

"""Serialize and parse WARC 1.1 records and archives compressed with a Zstandard dictionary.

Archives follow the IIPC's "Zstandard Compression for WARC Files": a skippable frame holding the
dictionary, then one frame per record, so each record can be read independently.
"""

import base64
import struct
import uuid
from collections.abc import Iterator, Mapping
from string import punctuation
from urllib.parse import quote

import zstandard

# Skippable frame magic numbers: one for the dictionary frame, one for frames that readers ignore.
_DICTIONARY_MAGIC = 0x184D2A5D
_EXTENSION_MAGIC = 0x184D2A50

_FRAME_HEADER = "<II"
EMPTY_FRAME = struct.pack(_FRAME_HEADER, _EXTENSION_MAGIC, 0)

# An extension field, since WARC has no standard field for the source row id.
PAGE_ID_FIELD = "Duebook-Page-ID"

_READ_BYTES = 16 * 1024

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def build_page_record(page: Mapping, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if ``first_id`` is set."""
    is_revisit = page["first_id"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["url"], page["sha1"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = page["page_id"]
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                page["first_id"], page["first_url"], page["sha1"], date
            ),
            "WARC-Refers-To-Target-URI": _escape_target_uri(page["first_url"]),
            "WARC-Refers-To-Date": date,
        }
    block = (
        _HTTP_HEADER_TEMPLATE % len(page["payload"])
        + _BLANK_LINE
        + (b"" if is_revisit else page["payload"])
    )
    fields["Content-Length"] = len(block)
    header = "\r\n".join(f"{name}: {value}" for name, value in fields.items()).encode()
    return _VERSION_LINE + header + _BLANK_LINE + block + _BLANK_LINE


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable dictionary frame that starts an archive."""
    compressed = zstandard.compress(dictionary)
    return struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(compressed)) + compressed


def read_records(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's offset and length in the archive, its fields and its payload.

    Field names are lowercased. A corrupt archive raises ``ValueError`` or ``ZstdError``.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        if len(archive) - offset < len(EMPTY_FRAME):
            raise ValueError("the archive ends within a frame")
        magic, length = struct.unpack_from(_FRAME_HEADER, archive, offset)
        if magic & ~0xF == _EXTENSION_MAGIC:
            end = offset + len(EMPTY_FRAME) + length
            if magic == _DICTIONARY_MAGIC:
                decompressor = _create_decompressor(archive[end - length : end])
        else:
            record, end = _read_frame(decompressor, archive, offset)
            yield offset, end - offset, *_parse_record(record)
        offset = end


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_frame(
    decompressor: zstandard.ZstdDecompressor, archive: bytes, offset: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its contents and end offset."""
    frame, parts = decompressor.decompressobj(), []
    while not frame.eof:
        chunk = archive[offset : offset + _READ_BYTES]
        if not chunk:
            raise ValueError("the archive ends within a frame")
        parts.append(frame.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(frame.unused_data)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in split_lines}
    length = int(fields.get("content-length", 0))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("a frame does not hold one whole record")
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]


def _make_record_id(
    page_id: int | None, url: str | None, sha1: bytes, date: str
) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {sha1.hex()}').urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters, which could break a header."""
    return quote(url, safe=punctuation) if url else "about:blank"

"""Split large CSV files into chunks so that no task has to hold an entire file in memory.

A line break inside a quoted field does not end a record, so files cannot be split at arbitrary
lines. Each block is therefore scanned speculatively for both starting states: outside and inside
quotes. Propagating the quote state through these small per-block results then gives the actual
record boundaries (Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics",
SIGMOD 2019). File content is never shuffled.
"""

import codecs
import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.functions.csv_text import (
    OPENING_QUOTE_PATTERN,
    QUOTED_TEXT_PATTERN,
    RECORD_PATTERN,
)
from duebook.runtime import get_shuffle_partitions
from duebook.sources.access import ArrowLocation
from duebook.sources.listing import TIMESTAMP_TYPE

_RECORD = re.compile(RECORD_PATTERN.encode())
_RECORD_LINE = re.compile(rf"{RECORD_PATTERN}\r?\n".encode())
_UP_TO_OPEN_QUOTE = re.compile(
    rf'(?:[^"]++|{OPENING_QUOTE_PATTERN}{QUOTED_TEXT_PATTERN}"|(?<=[^,\n])")*+'.encode()
)
_LOOK_AHEAD_BYTES = 64 * 1024

_FILE_SCHEMA = "source_file string, received_at timestamp"
# Both arrays are indexed by whether the block begins inside quotes.
_BLOCK_SCAN_SCHEMA = f"{_FILE_SCHEMA}, size long, block long, first_record array<long>, ends_inside array<boolean>"
_CHUNK_SCHEMA = (
    f"{_FILE_SCHEMA}, piece long, span struct<start: long, bytes: long, header: binary>"
)
_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "bytes": pa.int64(), "header": pa.binary()}
)


def split_at_record_boundaries(
    files_df: DataFrame, root: ArrowLocation, block_bytes: int
) -> DataFrame:
    """Split files (source_file, received_at, size) under ``root`` into record-aligned byte ranges.

    Chunk 0 starts at the beginning of the file. Each later chunk includes a copy of the header, so
    it can be parsed as a standalone file.
    """
    return (
        files_df.selectExpr(
            "*", f"explode(sequence(0, (size - 1) DIV {block_bytes})) AS block"
        )
        .repartition(
            get_shuffle_partitions(files_df.sparkSession), "source_file", "block"
        )
        .mapInArrow(
            lambda batches: _scan_blocks(batches, root, block_bytes), _BLOCK_SCAN_SCHEMA
        )
        .groupBy("source_file")
        .applyInArrow(lambda block_scans: _split_file(block_scans, root), _CHUNK_SCHEMA)
    )


def _open(root: ArrowLocation, source_file: str) -> pa.NativeFile:
    filesystem, root_path = root.open()
    return filesystem.open_input_file(f"{root_path}/{source_file}")


def _read_lines_in_range(
    file: pa.NativeFile, start: int, end: int
) -> tuple[int, bytes]:
    """Return the offset and content of the complete lines that start within a byte range."""
    if start == 0:
        text = file.read(end).removeprefix(codecs.BOM_UTF8)
    else:
        file.seek(start - 1)
        text = file.read(end - start + 1).partition(b"\n")[2]
    offset, parts = file.tell() - len(text), [text]
    while parts[-1] and not parts[-1].endswith(b"\n"):
        rest_of_line, line_break, _ = file.read(_LOOK_AHEAD_BYTES).partition(b"\n")
        parts.append(rest_of_line + line_break)
    return offset, b"".join(parts)


def _ends_inside_quotes(text: bytes) -> bool:
    return _UP_TO_OPEN_QUOTE.match(text).end() < len(text)


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], root: ArrowLocation, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first_record_offsets, end_quote_states = [], []
        for block in batch.to_pylist():
            start = block["block"] * block_bytes
            with _open(root, block["source_file"]) as file:
                offset, text = _read_lines_in_range(file, start, start + block_bytes)
            quote_prefixed = b'"' + text
            partial_record = _RECORD_LINE.match(quote_prefixed)
            next_record_offset = (
                offset - 1 + partial_record.end() if partial_record else None
            )
            first_record_offsets.append([offset if text else None, next_record_offset])
            end_quote_states.append(
                [_ends_inside_quotes(text), _ends_inside_quotes(quote_prefixed)]
            )
        yield batch.append_column(
            "first_record", pa.array(first_record_offsets, pa.list_(pa.int64()))
        ).append_column("ends_inside", pa.array(end_quote_states, pa.list_(pa.bool_())))


def _read_header(file: pa.NativeFile) -> tuple[bytes, int]:
    """Return a file's header with a trailing line break, and the header's end offset."""
    text = b""
    while next_bytes := file.read(max(len(text), _LOOK_AHEAD_BYTES)):
        text += next_bytes
        without_bom = text.removeprefix(codecs.BOM_UTF8)
        header_match = _RECORD.search(without_bom)
        if header_match and header_match.end() < len(without_bom):
            return (
                header_match.group() + b"\r\n",
                len(text) - len(without_bom) + header_match.end(),
            )
    return b"", len(text)


def _build_spans(blocks: list[dict], root: ArrowLocation) -> list[dict]:
    """Combine one file's ordered block scans into record-aligned byte ranges."""
    record_starts, in_quotes = [], False
    for block in blocks:
        record_starts.append(block["first_record"][in_quotes])
        in_quotes = block["ends_inside"][in_quotes]
    if in_quotes:
        # The unterminated field may cover most of the file. Emitting just a quote causes the same
        # parse failure without reading the content.
        return [{"start": 0, "bytes": 0, "header": b'"'}]

    with _open(root, blocks[0]["source_file"]) as file:
        header, header_end = _read_header(file)
    split_offsets = [
        start for start in record_starts if start is not None and start > header_end
    ]
    return [
        {"start": start, "bytes": end - start, "header": header if start else b""}
        for start, end in pairwise([0, *split_offsets, blocks[0]["size"]])
    ]


def _split_file(block_scans: pa.Table, root: ArrowLocation) -> pa.Table:
    spans = _build_spans(block_scans.sort_by("block").to_pylist(), root)
    return pa.table(
        {
            "source_file": pa.repeat(block_scans["source_file"][0], len(spans)),
            "received_at": pa.repeat(
                block_scans["received_at"][0].cast(TIMESTAMP_TYPE), len(spans)
            ),
            "piece": range(len(spans)),
            "span": pa.array(spans, _SPAN_TYPE),
        }
    )

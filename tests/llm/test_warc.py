"""Test WARC round trips and format compatibility with other tools, using synthetic pages."""

import base64
import hashlib
import struct
from collections import Counter

import pyarrow as pa
import pytest
import zstandard

from duebook.llm import queries
from duebook.llm.warc import (
    CompressionConfig,
    index_records,
    read_archives,
    write_archives,
)
from tests.llm.corpus import generate_text, table
from tests.support.rows import collect_dicts, read_rows, collect_sorted_tuples

PAGE_TYPES = {"page_id": pa.int64(), "html": pa.string(), "url": pa.string()}


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_all_sample_pages_round_trip(spark, sample_dir):
    first_page_ids, expected = {}, []
    for page in sorted(
        read_rows(sample_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = page["html"].encode()
        type_and_ref = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        first_page_ids.setdefault(payload, page["page_id"])
        expected.append((page["page_id"], len(payload), digest(payload), *type_and_ref))

    assert collect_sorted_tuples(queries.archived_pages(spark, sample_dir)) == expected


def test_records_decompress_independently_with_embedded_dictionary(spark, tmp_path):
    pages = [
        (n, f"<html><nav>{generate_text('menu', 80)}</nav>{generate_text(n // 2, 20)}")
        for n in range(200)
    ]
    archive_dir = tmp_path / "archives"
    single_partition_df = table(spark, pages, PAGE_TYPES).coalesce(1)
    write_archives(single_partition_df, str(archive_dir), min_revisit_bytes=10**6)

    [archive] = (path.read_bytes() for path in archive_dir.glob("*.warc.zst"))

    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    assert magic == 0x184D2A5D and dictionary.dict_id()
    byte_ranges = collect_sorted_tuples(
        read_archives(spark, str(archive_dir)), "page_id", "offset", "length"
    )
    for (_, html), (_, offset, length) in zip(pages, byte_ranges, strict=True):
        frame = archive[offset : offset + length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(f"\r\n\r\n{html}\r\n\r\n".encode())
        assert length < len(zstandard.compress(record)) / 2

    # Truncate the archive to simulate corruption.
    (tmp_path / "torn.warc.zst").write_bytes(archive[:-50])
    with pytest.raises(Exception, match="torn.warc.zst is damaged"):
        read_archives(spark, str(tmp_path)).count()


@pytest.mark.parametrize(
    "archive_bytes, page_bytes", [(10_000, 1000), (8 * 2**20, 2**19)]
)
def test_writer_rolls_over_at_archive_size_limit(
    spark, tmp_path, archive_bytes, page_bytes
):
    pages = [(page_id, f"page {page_id}".ljust(page_bytes)) for page_id in range(40)]
    archive_dir = f"{tmp_path}/archives"
    single_partition_df = table(spark, pages, PAGE_TYPES).coalesce(1)

    write_archives(
        single_partition_df,
        archive_dir,
        compression=CompressionConfig(archive_bytes=archive_bytes),
    )

    records_df = read_archives(spark, archive_dir)
    record_counts = Counter(collect_sorted_tuples(records_df, "archive")).values()
    assert len(record_counts) >= 3 and max(record_counts) * page_bytes <= archive_bytes
    assert collect_sorted_tuples(records_df, "page_id", "string(payload)") == pages


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(table(spark, [], PAGE_TYPES), f"{tmp_path}/archives")

    assert (
        collect_dicts(index_records(read_archives(spark, f"{tmp_path}/archives"))) == []
    )

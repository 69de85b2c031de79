"""Read and write web pages as dictionary-compressed WARC archives.

All I/O uses Spark's built-in reader and writer, so any storage available to the session works and
output from failed or retried tasks is never visible. Each archive is read into memory whole, so a
task rolls over to a new file, repeating the dictionary, before the current one grows too large.
"""

import base64
import datetime
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha1,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from duebook.functions.sql import aliased_columns
from duebook.llm.arrays import slice_batches
from duebook.llm.frames import checkpoint_and_release, text_or_empty
from duebook.llm.warc_format import (
    EMPTY_FRAME,
    PAGE_ID_FIELD,
    build_dictionary_frame,
    build_page_record,
    read_records,
)
from duebook.operators.joins import broadcast_or_salted_join
from duebook.sources import storage

SUFFIX = ".warc.zst"
UNKNOWN_TIME = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 * 1024 * 1024

# The dictionary trainer rejects very small sample sets, so samples are repeated to reach this size.
_MIN_SAMPLES = 32


@dataclass(frozen=True)
class CompressionConfig:
    """Compression settings for WARC records.

    The dictionary is trained on at most ``sample_records`` records, sampled by hash, using at most
    ``sample_bytes`` of each payload. These limits affect only the size of the archives. An archive
    holds up to roughly ``archive_bytes`` of payload; pages are never split or truncated.
    """

    level: int = 6
    dictionary_bytes: int = 110 * 1024
    sample_records: int = 2000
    sample_bytes: int = 16 * 1024
    archive_bytes: int = 256 * 1024 * 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime.datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = 0,
    compression: CompressionConfig = CompressionConfig(),
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response record and the rest become revisit records. A null ``html`` is an empty payload, and
    long payloads are never truncated. A null or empty ``url`` is written as ``about:blank``. A null
    id is omitted from its record, which is never a revisit target. Duplicate rows produce duplicate
    records. Other columns are ignored, and empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    date = captured_at.astimezone(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("sha1", unhex(sha1("payload")))
    dictionary = _train_dictionary(captures, date, compression)
    level = compression.level
    batch_bytes = min(_BATCH_BYTES, compression.archive_bytes)
    batches_per_archive = compression.archive_bytes // batch_bytes

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
        for batch_index, batch in enumerate(
            slice_batches(batches, "payload", batch_bytes)
        ):
            frames = (
                []
                if batch_index % batches_per_archive
                else [build_dictionary_frame(dictionary)]
            )
            frames += [
                compressor.compress(build_page_record(page, date))
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"frames": [b"".join(frames)]})

    # The text writer passes bytes through unchanged. The line separator is a skippable frame.
    (
        _with_first_capture(captures, min_revisit_bytes)
        .mapInArrow(compress_batches, "frames binary")
        .select(col("frames").cast("string"))
        .write.option("maxRecordsPerFile", batches_per_archive)
        .text(folder, compression="none", lineSep=EMPTY_FRAME.decode("ascii"))
    )
    for name in storage.list_names(spark, folder):
        path = f"{folder}/{name}"
        if name.endswith(".txt") and storage.size_in_bytes(spark, path):
            storage.move(spark, path, path.removesuffix(".txt") + SUFFIX)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's archives into one row per record, with its location and ``payload``.

    Revisit records have an empty payload. A corrupt archive or a response with a digest mismatch
    fails the job with an error that names the file.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    yield from _read_record_batches(path, content.as_py())
                except (ValueError, zstandard.ZstdError) as error:
                    raise ValueError(f"{path} is damaged: {error}") from error

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def index_records(records: DataFrame) -> DataFrame:
    """Return the rows of ``read_archives`` with ``payload_bytes`` in place of the payload.

    A revisit gets the payload size of the response it references, and its page id as ``refers_to``.
    """
    payload_size = octet_length("payload").cast("bigint")
    entries = checkpoint_and_release(
        records.withColumn("payload_bytes", payload_size).drop("payload")
    )
    revisits = entries.where("record_type = 'revisit'").drop("payload_bytes")
    non_revisits = entries.where("record_type IS DISTINCT FROM 'revisit'")
    referenced_ids = revisits.select("refers_to_record").distinct()
    revisit_targets = (
        non_revisits.selectExpr(
            "record_id AS refers_to_record", "page_id AS refers_to", "payload_bytes"
        )
        .join(referenced_ids, "refers_to_record", "left_semi")
        .distinct()
    )
    resolved = broadcast_or_salted_join(
        revisits,
        checkpoint_and_release(revisit_targets),
        ["refers_to_record"],
        ["offset"],
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _with_first_capture(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``first_id`` and ``first_url`` of the original capture for duplicate payloads.

    The aggregation groups by digest only. Payloads are shuffled only if there are too many
    duplicated digests to broadcast, in which case hot keys are salted.
    """
    first_captures = (
        captures.where(octet_length("payload") >= min_bytes)
        .groupBy("sha1")
        .agg(
            *aliased_columns(
                first="min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL)",
                captures="count(*)",
            )
        )
        .where("captures > 1")
        .selectExpr("sha1", "first.page_id AS first_id", "first.url AS first_url")
    )
    joined = broadcast_or_salted_join(
        captures, checkpoint_and_release(first_captures), ["sha1"], ["page_id"]
    )
    is_first = "page_id <=> first_id AND url <=> first_url"
    return joined.withColumn("first_id", expr(f"IF({is_first}, NULL, first_id)"))


def _train_dictionary(
    captures: DataFrame, date: str, compression: CompressionConfig
) -> bytes:
    page_count = captures.count()
    hash_bucket = pmod(xxhash64("page_id", "url"), lit(max(page_count, 1)))
    sample = (
        captures.where(hash_bucket < compression.sample_records)
        .withColumn("payload", substring("payload", 1, compression.sample_bytes))
        .orderBy("sha1", "page_id", "url")
        .take(compression.sample_records)
    )
    default_page = {
        "page_id": 0,
        "url": None,
        "payload": b"",
        "sha1": b"",
        "first_id": None,
    }
    pages = [default_page | page.asDict() for page in sample] or [default_page]
    records = [build_page_record(page, date) for page in pages] * (
        1 + _MIN_SAMPLES // len(pages)
    )
    dictionary = zstandard.train_dictionary(
        compression.dictionary_bytes, records, k=1024, d=8, level=compression.level
    )
    return dictionary.as_bytes()


def _read_record_batches(path: str, archive: bytes) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for offset, length, fields, payload in read_records(archive):
        rows.append(
            {"archive": path, "offset": offset, "length": length}
            | _record_to_row(fields, payload)
        )
        batch_bytes += length + len(payload)
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(fields: dict[str, str], payload: bytes) -> dict:
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    can_verify_digest = fields.get("warc-type") == "response" and algorithm == "sha1"
    if can_verify_digest and base64.b32decode(digest) != hashlib.sha1(payload).digest():
        raise ValueError("a payload does not match its digest")
    page_id = fields.get(PAGE_ID_FIELD.lower())
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "payload_digest": digest or None,
        "payload": payload,
    }

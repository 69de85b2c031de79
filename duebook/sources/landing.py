"""The landing folder: a directory tree of CSV files delivered by the regional offices.

Files are read in *chunks*. A typical file is a single chunk; larger files are split at record
boundaries. Each chunk is a metadata row in a DataFrame, and its content is fetched by the task that
processes that row. Jobs can therefore filter, sort and annotate chunks before reading them, so file
content is never shuffled.

Spark's built-in file sources are unsuitable: they hold the full listing on the driver, silently
skip empty and hidden files, and cannot split files whose quoted fields may contain line breaks.
"""

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.errors import MissingInputError
from duebook.runtime import get_parallelism
from duebook.sources import storage
from duebook.sources.access import ArrowLocation, resolve_arrow_location
from duebook.sources.large_files import split_at_record_boundaries
from duebook.sources.listing import list_files

FEED_SUFFIX = ".csv"

# Parsing a chunk takes about ten times this much memory per task.
CHUNK_BYTES = 4 * 1024 * 1024

# Target range of bytes read per task. Opening a file is costed as reading a few kilobytes.
_MIN_TASK_BYTES = 1024 * 1024
_MAX_TASK_BYTES = 256 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 4 * 1024

# Small reads from remote storage are latency-bound, so each task runs several concurrently.
_READ_THREADS_PER_TASK = 4

_WHOLE_FILE_SPAN = "struct(0L AS start, size AS bytes, X'' AS header)"


@dataclass(frozen=True)
class Pieces:
    """Metadata for unread file chunks under ``root``, and the number of tasks to read them with.

    ``rows`` has the columns ``source_file``, ``received_at``, ``piece`` (the zero-based chunk index
    within the file) and ``span`` (the chunk's byte range). Other columns are passed through.
    """

    rows: DataFrame
    root: ArrowLocation
    tasks: int

    def with_rows(self, chunks_df: DataFrame) -> "Pieces":
        """Return a copy with ``rows`` replaced by a filtered or enriched version."""
        return replace(self, rows=chunks_df)

    def read(self, task: str = "hash(source_file, piece)") -> DataFrame:
        """Add each chunk's ``content``, partitioning by the ``task`` expression modulo ``tasks``."""
        output_schema = self.rows.selectExpr("*", "binary(NULL) AS content").schema
        return (
            self.rows.repartitionById(self.tasks, expr(f"int({task})"))
            .mapInArrow(partial(_read_spans, root=self.root), output_schema)
            .selectExpr("* EXCEPT (content)", "string(content) AS content")
        )


class LandingFolder:
    """Lists and chunks the ``.csv`` files under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, piece_bytes: int = CHUNK_BYTES
    ) -> None:
        if not storage.exists(spark, root):
            raise MissingInputError(f"there is no landing folder at {root}")
        self.spark = spark
        self.root = resolve_arrow_location(spark, root)
        self.piece_bytes = piece_bytes

    def files(self) -> DataFrame:
        """Return ``source_file``, ``received_at`` and ``size`` for each file currently present."""
        return list_files(self.spark, self.root, FEED_SUFFIX)

    def pieces(self, files_df: DataFrame | None = None) -> Pieces:
        """Split the files in ``files_df`` into chunks. Defaults to all feed files in the folder."""
        files_df = self.files() if files_df is None else files_df
        total_cost_bytes, max_file_bytes = files_df.selectExpr(
            f"coalesce(sum(size + {_FILE_OPEN_COST_BYTES}), 0)",
            "coalesce(max(size), 0)",
        ).first()

        is_large = f"size > {self.piece_bytes}"
        chunks_df = files_df.filter(f"NOT {is_large}").selectExpr(
            "source_file", "received_at", "0L AS piece", f"{_WHOLE_FILE_SPAN} AS span"
        )
        if max_file_bytes > self.piece_bytes:
            split_df = split_at_record_boundaries(
                files_df.filter(is_large), self.root, self.piece_bytes
            )
            chunks_df = chunks_df.unionByName(split_df)

        min_tasks = min(
            get_parallelism(self.spark), 1 + total_cost_bytes // _MIN_TASK_BYTES
        )
        return Pieces(
            chunks_df,
            self.root,
            max(min_tasks, math.ceil(total_cost_bytes / _MAX_TASK_BYTES)),
        )

    def fingerprint(self) -> str:
        """Return a digest that changes when a feed file is added, removed or redelivered."""
        digest_expr = "concat_ws('-', count(*), hex(bit_xor(xxhash64(*))))"
        return self.files().selectExpr(digest_expr).first()[0]


def list_chunks(spark: SparkSession, path: str) -> Pieces:
    """Return the chunks of a single CSV file, or of all CSV files in a folder."""
    if storage.is_folder(spark, path):
        return LandingFolder(spark, path).pieces()
    folder, file_name = storage.qualify_path(spark, path).rsplit("/", 1)
    file_df = spark.sql(
        "SELECT :name AS source_file, timestamp(NULL) AS received_at, bigint(:size) AS size",
        {"name": file_name, "size": storage.size_in_bytes(spark, path)},
    )
    return LandingFolder(spark, f"{folder}/").pieces(file_df)


def _read_spans(
    batches: Iterator[pa.RecordBatch], root: ArrowLocation
) -> Iterator[pa.RecordBatch]:
    filesystem, root_path = root.open()

    def read_span(source_file: str, span: dict) -> bytes | None:
        try:
            with filesystem.open_input_file(f"{root_path}/{source_file}") as file:
                return span["header"] + file.read_at(span["bytes"], span["start"])
        except FileNotFoundError:
            return None

    with ThreadPoolExecutor(_READ_THREADS_PER_TASK) as pool:
        for sub_batch in (
            sub_batch for batch in batches for sub_batch in _split_batch_by_size(batch)
        ):
            contents = pool.map(
                read_span,
                sub_batch["source_file"].to_pylist(),
                sub_batch["span"].to_pylist(),
            )
            yield sub_batch.append_column("content", pa.array(contents, pa.binary()))


def _split_batch_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch of chunks into slices covering roughly ``CHUNK_BYTES`` of content each."""
    cumulative_bytes = accumulate(batch["span"].field("bytes").to_pylist())
    offset = 0
    for _, group in groupby(cumulative_bytes, key=lambda size: size // CHUNK_BYTES):
        length = len(list(group))
        yield batch.slice(offset, length)
        offset += length

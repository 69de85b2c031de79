"""Landing folder archives: tables of ``source_file``, ``received_at`` and ``content``."""

from collections.abc import Iterator
from functools import cache, partial
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.sources import storage
from duebook.sources.access import ArrowLocation, resolve_arrow_location
from duebook.sources.landing import FEED_SUFFIX


def archive_to_chunks(archive_df: DataFrame) -> DataFrame:
    """Return each archived feed file as a single chunk, including its content."""
    return archive_df.filter(f"endswith(source_file, '{FEED_SUFFIX}')").selectExpr(
        "source_file", "received_at", "0L AS piece", "content"
    )


def unpack_archive(archive_df: DataFrame, folder: str) -> None:
    """Write each archive row as a file under ``folder``.

    Each task writes its own rows. Retries are idempotent because they write the same bytes.
    """
    root = resolve_arrow_location(archive_df.sparkSession, folder)
    storage.make_folder(archive_df.sparkSession, folder)
    files_df = archive_df.select("source_file", "content")
    written_df = files_df.mapInArrow(
        partial(_write_files, root=root), "source_file string"
    )
    written_df.write.save(format="noop", mode="append")


def _write_files(
    batches: Iterator[pa.RecordBatch], root: ArrowLocation
) -> Iterator[pa.RecordBatch]:
    filesystem, root_path = root.open()
    ensure_folder = cache(filesystem.create_dir)
    for batch in batches:
        for source_file, content in zip(
            batch["source_file"].to_pylist(), batch["content"]
        ):
            path = PurePosixPath(source_file)
            if path.is_absolute() or ".." in path.parts:
                raise ValueError(f"{source_file!r} points outside the landing folder")
            ensure_folder(str(root_path / path.parent))
            with filesystem.open_output_stream(
                str(root_path / path), compression=None
            ) as file:
                file.write(content.as_buffer())
        yield batch.select(["source_file"])

"""Distributed recursive file listing, returned as a DataFrame.

Each task lists its assigned folders and a limited number of their subfolders, deferring the rest
to the next pass. Small trees are listed in one pass, large trees are spread across the cluster,
and no process holds more than one folder's entries at a time.
"""

from collections import deque
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from duebook.runtime import checkpointed, get_parallelism
from duebook.sources.access import ArrowLocation

FILE_SCHEMA = "source_file string, received_at timestamp, size long"
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

# Folders that are still to be listed have a null size and a path with a trailing slash.
_LISTING_SCHEMA = pa.schema(
    {"source_file": pa.string(), "received_at": TIMESTAMP_TYPE, "size": pa.int64()}
)

# A task stops descending into subfolders after this many entries. Opening a folder costs about
# as much as reading a hundred entries.
_ENTRIES_PER_TASK = 50_000
_FOLDER_COST = 100


def list_files(spark: SparkSession, root: ArrowLocation, suffix: str) -> DataFrame:
    """Return the relative path, mtime and size of each file under ``root`` ending in ``suffix``.

    The listing is checkpointed, so it does not change if new files arrive or an executor is lost.
    """
    list_folders = partial(
        _list_folders, root=root, suffix=suffix, allowance=_ENTRIES_PER_TASK
    )
    folders_df = spark.sql("SELECT '' AS source_file")
    file_dfs = []
    while True:
        entries_df = checkpointed(folders_df.mapInArrow(list_folders, FILE_SCHEMA))
        file_dfs.append(entries_df.filter("size IS NOT NULL"))
        pending_df = entries_df.filter("size IS NULL").select("source_file")
        if pending_df.isEmpty():
            return reduce(DataFrame.union, file_dfs)
        folders_df = pending_df.repartition(get_parallelism(spark), "source_file")


def _list_folders(
    batches: Iterator[pa.RecordBatch], root: ArrowLocation, suffix: str, allowance: int
) -> Iterator[pa.RecordBatch]:
    filesystem, root_path = root.open()
    queue = deque(
        path for batch in batches for path in batch["source_file"].to_pylist()
    )
    assigned_folders = set(queue)
    while queue and (allowance > 0 or queue[0] in assigned_folders):
        folder, files = queue.popleft(), []
        entries = filesystem.get_file_info(fs.FileSelector(f"{root_path}/{folder}"))
        allowance -= _FOLDER_COST + len(entries)
        for entry in entries:
            path = folder + entry.base_name
            if entry.type == fs.FileType.Directory:
                queue.append(f"{path}/")
            elif entry.is_file and path.endswith(suffix):
                files.append(
                    {
                        "source_file": path,
                        "received_at": entry.mtime,
                        "size": entry.size,
                    }
                )
        yield pa.RecordBatch.from_pylist(files, _LISTING_SCHEMA)
    yield pa.RecordBatch.from_pylist(
        [{"source_file": path} for path in queue], _LISTING_SCHEMA
    )

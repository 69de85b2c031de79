"""Versioned tables with atomic commits.

Spark's overwrite mode deletes a folder before writing, so a failed job loses the data, and a job
cannot overwrite the table it reads. A ``Table`` writes every change to a new ``load=...`` folder
and then commits a small JSON manifest under ``_versions`` listing the folders in that version::

    master/
        load=1-5f0c.../detected_day=0/part-....parquet
        load=2-91be.../detected_day=0/part-....parquet
        _versions/00000002.json

Files are never deleted, so previously read DataFrames stay valid; ``unused_folders`` lists the
folders eligible for cleanup. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.errors import IntegrityError, MissingInputError
from duebook.functions.sql import quoted
from duebook.sources import buckets, storage

LOAD_COLUMN = "load"
_LOAD_FOLDER = re.compile(f"{LOAD_COLUMN}=(?P<number>[0-9]+)-")

# Spark writes empty strings and nulls to the same partition; this sentinel keeps them distinct.
_EMPTY_PARTITION = "__EMPTY_TEXT__"

# A CSV file needs all its columns to be usable standalone, so partition by a copy of the column.
_CSV_PARTITION_SUFFIX = "-folder"

# Once a table has this many loads, an append also compacts the smallest into the new load.
MAX_LOADS = 16

# These options let CSV data round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {"parquet": {}, "csv": {**CSV_OPTIONS, "lineSep": "\n"}}


@dataclass(frozen=True)
class Batch:
    """An idempotency key that lets a table detect replayed batches.

    Batches from the same ``source``, such as a stream, must arrive in ``number`` order.
    """

    source: str
    number: int = 0


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table version: its folders and the last committed batch per source.

    ``goes_with`` pins the versions of the tables that its foreign keys reference. If ``buckets``
    is nonzero, the data is hash-bucketed into that many files by the ``bucket_by`` columns.
    """

    number: int = 0
    file_format: str = "parquet"
    partition_by: str | None = None
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    goes_with: dict[str, int] = field(default_factory=dict)
    bucket_by: list[str] = field(default_factory=list)
    buckets: int = 0

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch was committed in this version or an earlier one."""
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number


class Table:
    """A versioned Parquet or CSV table with atomic overwrites and appends.

    Write methods that take an optional ``Batch`` are no-ops if that batch is already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.partition_by = partition_by
        self.file_format = file_format
        self._last_read: tuple[TableVersion, DataFrame] | None = None

    def current(self) -> TableVersion:
        """Return the latest published version; its number is 0 if there is none.

        Version numbers are contiguous, so exponential search finds the latest without a listing.
        """
        latest, step = 0, 1
        while step:
            if storage.exists(self.spark, self._version_path(latest + step)):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        return self.version(latest) if latest else TableVersion()

    def version(self, number: int) -> TableVersion:
        """Return a published version by its number."""
        return TableVersion(**storage.read_json(self.spark, self._version_path(number)))

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.current().number > 0

    def paths(self, version: TableVersion | None = None) -> list[str]:
        """Return the data folder paths of a version, by default the current one."""
        return [f"{self.folder}/{name}" for name in (version or self.current()).folders]

    def size_in_bytes(self, version: TableVersion | None = None) -> int:
        """Return the total file size of a version, by default the current one."""
        return sum(
            storage.size_in_bytes(self.spark, path) for path in self.paths(version)
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version of the table, by default the current one."""
        version = version or self.current()
        if version.number == 0:
            raise MissingInputError(f"there is no table at {self.folder}")
        if self._last_read is None or self._last_read[0] != version:
            self._last_read = version, self._open(version)
        return self._last_read[1]

    def unused_folders(self) -> list[str]:
        """List load folders unreferenced by the current version, for a retention job to remove.

        Loads that are still being written or are awaiting publication are excluded.
        """
        version = self.current()
        referenced_loads = {name.split("/")[0] for name in version.folders}
        load_matches = filter(
            None, map(_LOAD_FOLDER.match, storage.list_names(self.spark, self.folder))
        )
        return [
            f"{self.folder}/{match.string}"
            for match in load_matches
            if int(match["number"]) <= version.number
            and match.string not in referenced_loads
        ]

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``rows``."""
        base = self.current()
        if not base.holds(batch):
            self.publish(self._write(rows, base, [], batch))

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows``, compacting the smallest loads once the table reaches ``MAX_LOADS``."""
        base = self.current()
        if base.holds(batch):
            return
        if folders_to_compact := self._smallest_loads(base):
            self._check_same_layout(rows, base)
            rows = rows.unionByName(
                self._open(replace(base, folders=folders_to_compact))
            )
        retained_folders = [
            name for name in base.folders if name not in folders_to_compact
        ]
        self.publish(self._write(rows, base, retained_folders, batch))

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[int], batch: Batch | None = None
    ) -> None:
        """Drop the listed partitions and append ``rows``, without rewriting other partitions."""
        base = self.current()
        if not base.holds(batch):
            self.publish(
                self._write(rows, base, self.folders_without(base, partitions), batch)
            )

    def folders_without(
        self, version: TableVersion, partitions: Collection[int]
    ) -> list[str]:
        """Return a version's partition folders, excluding ``partitions``."""
        excluded = {f"{self.partition_by}={partition:d}" for partition in partitions}
        folders = self._partition_folders(version)
        return [name for name in folders if name.split("/")[1] not in excluded]

    def draft(self, rows: DataFrame, kept: Sequence[str] = ()) -> TableVersion:
        """Write an uncommitted version that can be read and validated before it is published.

        It contains ``rows`` plus the ``kept`` folders from an earlier version.
        """
        return self._write(rows, self.current(), kept, None)

    def draft_in_buckets(
        self, rows: DataFrame, keys: Sequence[str], num_buckets: int
    ) -> TableVersion:
        """Like ``draft``, but write bucketed Parquet so that joins on ``keys`` avoid a shuffle."""
        base = self.current()
        load_name = _new_load_folder_name(base)
        buckets.write(rows, f"{self.folder}/{load_name}", keys, num_buckets)
        layout = {
            "schema": rows.schema.jsonValue(),
            "bucket_by": list(keys),
            "buckets": num_buckets,
        }
        return TableVersion(
            base.number + 1, folders=[load_name], batches=base.batches, **layout
        )

    def publish(self, version: TableVersion) -> None:
        """Commit a draft as the current version; raise if another writer committed first."""
        storage.create_json_atomically(
            self.spark, self._version_path(version.number), asdict(version)
        )

    def _version_path(self, number: int) -> str:
        return f"{self.folder}/_versions/{number:08d}.json"

    def _open(self, version: TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if version.buckets:
            [path] = self.paths(version)
            return buckets.read(
                self.spark, path, schema, version.bucket_by, version.buckets
            )
        df = self.spark.read.load(
            self.paths(version),
            version.file_format,
            schema,
            basePath=self.folder,
            **_FORMAT_OPTIONS[version.file_format],
        )
        df = _rename_partition(df, version.partition_by, _EMPTY_PARTITION, "")
        return df.selectExpr(*map(quoted, schema.names))

    def _write(
        self,
        rows: DataFrame,
        base: TableVersion,
        kept: Sequence[str],
        batch: Batch | None,
    ) -> TableVersion:
        if kept:
            self._check_same_layout(rows, base)
        number = base.number + 1
        load_name = _new_load_folder_name(base)
        partition_column = self.partition_by
        output_df = _rename_partition(rows, partition_column, "", _EMPTY_PARTITION)
        if partition_column and self.file_format == "csv":
            partition_column = f"{self.partition_by}{_CSV_PARTITION_SUFFIX}"
            output_df = output_df.withColumn(
                partition_column, output_df[self.partition_by]
            )
        output_df.write.save(
            f"{self.folder}/{load_name}",
            self.file_format,
            partitionBy=partition_column,
            **_FORMAT_OPTIONS[self.file_format],
        )
        batches = (
            {**base.batches, batch.source: batch.number} if batch else base.batches
        )
        schema = rows.schema.jsonValue()
        return TableVersion(
            number,
            self.file_format,
            self.partition_by,
            schema,
            [*kept, load_name],
            batches,
        )

    def _smallest_loads(self, version: TableVersion) -> list[str]:
        """Return the folders to compact, if the version has at least ``MAX_LOADS`` loads.

        After the smallest two, a load is selected only if it is no larger than the total selected
        so far. Load sizes therefore grow geometrically, which limits write amplification.
        """
        loads = {name.split("/")[0] for name in version.folders}
        if len(loads) < MAX_LOADS:
            return []
        sizes = {
            load: storage.size_in_bytes(self.spark, f"{self.folder}/{load}")
            for load in loads
        }
        selected_loads: list[str] = []
        for load in sorted(loads, key=sizes.get):
            if len(selected_loads) < 2 or sizes[load] <= sum(
                map(sizes.get, selected_loads)
            ):
                selected_loads.append(load)
        return [
            name for name in version.folders if name.split("/")[0] in selected_loads
        ]

    def _check_same_layout(self, rows: DataFrame, base: TableVersion) -> None:
        stored_schema = StructType.fromJson(base.schema).simpleString()
        stored_layout = (base.file_format, base.partition_by, stored_schema)
        incoming_layout = (
            self.file_format,
            self.partition_by,
            rows.schema.simpleString(),
        )
        if incoming_layout != stored_layout:
            raise IntegrityError(
                f"{self.folder} holds {stored_layout}, not {incoming_layout}"
            )

    def _partition_folders(self, version: TableVersion) -> list[str]:
        folders = [name for name in version.folders if "/" in name]
        for load in (name for name in version.folders if "/" not in name):
            names = storage.list_names(self.spark, f"{self.folder}/{load}")
            folders += [f"{load}/{name}" for name in names if "=" in name]
        return folders


def _new_load_folder_name(base: TableVersion) -> str:
    return f"{LOAD_COLUMN}={base.number + 1}-{uuid.uuid4().hex}"


def _rename_partition(
    rows: DataFrame, column: str | None, old_value: str, new_value: str
) -> DataFrame:
    if (column, "string") not in rows.dtypes:
        return rows
    return rows.replace(old_value, new_value, subset=[column])


def read_snapshot(spark: SparkSession, folder: str, facts: str) -> dict[str, DataFrame]:
    """Read the current ``facts`` table and the table versions it pins, keyed by table name."""
    fact_table = Table(spark, f"{folder}/{facts}")
    version = fact_table.current()
    snapshot = {facts: fact_table.read(version)}
    for name, number in version.goes_with.items():
        referenced_table = Table(spark, f"{folder}/{name}")
        snapshot[name] = referenced_table.read(referenced_table.version(number))
    return snapshot


def store(rows: DataFrame, folder: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, folder, file_format=file_format)
    table.replace(rows)
    return table.read()


def store_issues(
    issues: DataFrame,
    folder: str,
    has_issues: bool | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Like ``store``, but do not create a table if there are no issues.

    An existing table is still overwritten, to clear stale issues from earlier runs.
    """
    if has_issues is None:
        has_issues = not issues.isEmpty()
    if has_issues or Table(issues.sparkSession, folder).exists():
        return store(issues, folder, file_format)
    return issues

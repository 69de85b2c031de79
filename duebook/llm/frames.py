"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from duebook.functions.sql import quoted
from duebook.llm.arrays import find_run_boundaries
from duebook.runtime import checkpointed

# Salt for skewed joins. It spreads a hot key even when its rows are identical in every column.
TASK_PARTITION_KEY = ("spark_partition_id()",)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(quoted(column)), lit(""))


def row_key() -> Column:
    """Return a document's 64-bit ``row_key`` hash, usable even with null or duplicate IDs."""
    return xxhash64("doc_id", text_or_empty()).alias("row_key")


def pack_row_struct(rows: DataFrame, exclude_columns: Sequence[str] = ()) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with internal columns.

    Use ``exclude_columns`` to omit columns that the operator is about to add.
    """
    return struct(*map(quoted, rows.drop(*exclude_columns).columns)).alias("row")


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and clean up the upstream shuffle files.

    This limits a multi-step job's shuffle disk usage to one step at a time.
    """
    isolated_df = rows.select("*")
    checkpointed_df = checkpointed(isolated_df)
    isolated_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to Arrow tables of multiple complete groups, sorted by their integer ``keys``.

    Batching avoids per-group call overhead for millions of small groups. The caller must limit
    group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            last_group_start = find_run_boundaries(
                *(table[key].to_numpy() for key in keys)
            )[-2]
            if last_group_start:
                yield from work(table.slice(0, last_group_start))
            pending_batches = table.slice(last_group_start).to_batches()
        if pending_batches:
            yield from work(pa.Table.from_batches(pending_batches))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )

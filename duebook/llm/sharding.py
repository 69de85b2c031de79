"""Split rows into contiguous shards of roughly equal byte size using a global prefix sum.

Rows are sorted into range partitions and checkpointed. Only per-partition totals are collected to
the driver; these give each task the global byte and row offsets at which its partition starts.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from duebook.llm.arrays import lengths_to_offsets
from duebook.llm.frames import checkpoint_and_release, text_or_empty, pack_row_struct


def stored_size(column: str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one separator byte (1 for null or empty text)."""
    return octet_length(text_or_empty(column)).cast("bigint") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    order: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both 0-based in ``order``.

    ``size`` defaults to ``stored_size``; null or negative sizes count as 0. Each row is assigned
    to the shard containing its middle byte, so shard sizes deviate from the mean by at most the
    size of the largest row. Very long texts are never split and may leave a shard empty. Null keys
    sort first. Ties are broken by row hash, and duplicate rows each get their own slot. Empty input
    produces empty output. Existing ``shard`` and ``slot`` columns are replaced; all other columns
    are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = greatest(stored_size() if size is None else size, lit(0)).cast("bigint")
    keyed_df = df.select(
        pack_row_struct(df, ["shard", "slot"]),
        size.alias("size"),
        *(col(key).alias(f"key_{i}") for i, key in enumerate(order)),
    )
    sorted_df = checkpoint_and_release(
        keyed_df.orderBy(*keyed_df.columns[2:], xxhash64(to_json("row"))).select(
            "row", "size", spark_partition_id().alias("range")
        )
    )
    partition_offsets, total_bytes = _compute_partition_offsets(sorted_df)
    boundaries = np.array(
        [total_bytes * shard // num_shards for shard in range(1, num_shards)], np.int64
    )

    positions_df = _assign_shard_positions(
        sorted_df.drop("row"), partition_offsets, boundaries
    )
    shard_starts = dict(positions_df.groupBy("shard").agg(F.min("position")).collect())
    shard_starts_col = lit(
        np.array([shard_starts.get(shard, 0) for shard in range(num_shards)], np.int64)
    )
    slot = col("position") - shard_starts_col[col("shard")]
    return _assign_shard_positions(sorted_df, partition_offsets, boundaries).select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by ``shard``.

    No shuffle is needed. Each shard gets one file per range partition it spans, and the file names
    sort in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _compute_partition_offsets(
    sorted_df: DataFrame,
) -> tuple[dict[int, tuple[int, int]], int]:
    """Return each range partition's starting byte and row offsets, and the total byte count."""
    partition_totals = (
        sorted_df.groupBy("range").agg(F.sum("size"), count("*")).collect()
    )
    partition_offsets = {}
    byte_offset = 0
    row_offset = 0
    for partition_id, byte_count, row_count in sorted(partition_totals):
        partition_offsets[partition_id] = byte_offset, row_offset
        byte_offset += byte_count
        row_offset += row_count
    return partition_offsets, byte_offset


def _assign_shard_positions(
    sorted_df: DataFrame,
    partition_offsets: dict[int, tuple[int, int]],
    boundaries: np.ndarray,
) -> DataFrame:
    """Add each row's ``shard`` and global ``position``. Assumes one range partition per task."""

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offsets = None
        for batch in batches:
            byte_offset, row_offset = (
                next_offsets or partition_offsets[batch["range"][0].as_py()]
            )
            sizes = batch["size"].to_numpy()
            prefix_sums = byte_offset + lengths_to_offsets(sizes)
            shard_ids = np.searchsorted(
                boundaries, prefix_sums[:-1] + sizes // 2, side="right"
            )
            sharded_batch = batch.append_column(
                "shard", pa.array(shard_ids, pa.int32())
            )
            yield sharded_batch.append_column(
                "position", pa.array(row_offset + np.arange(len(sizes)))
            )
            next_offsets = prefix_sums[-1], row_offset + len(sizes)

    schema = (
        StructType(list(sorted_df.schema))
        .add("shard", "integer")
        .add("position", "long")
    )
    return sorted_df.mapInArrow(assign_positions, schema)

"""Consecutive row numbers and running totals without shuffling to a single partition.

Rows are range-partitioned, sorted and numbered within each partition. Only the partition totals are
collected, to compute each partition's global offset. The sorted rows are checkpointed between these
steps, so row numbers are stable across task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from duebook.functions.sql import aliased_columns, quoted
from duebook.runtime import checkpointed

Order = Sequence[Column | str]

_ORIGINAL_COLUMNS = "* EXCEPT (_range, _place)"

# monotonically_increasing_id() stores the row index within the partition in its lower 33 bits.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {2**33}"


def add_row_numbers(
    rows: DataFrame, order: Order, name: str, start: int = 1
) -> DataFrame:
    """Add a bigint column ``name`` that numbers the rows from ``start`` in the given order."""
    sorted_df, partition_offset = _range_partition_and_sort(rows, order, weight="1")
    row_number = f"{start:d} + {partition_offset} + _place"
    return sorted_df.selectExpr(_ORIGINAL_COLUMNS, f"{row_number} AS {quoted(name)}")


def total_before(rows: DataFrame, order: Order, weight: str, name: str) -> DataFrame:
    """Add a bigint column ``name`` with the sum of the integer ``weight`` over preceding rows."""
    sorted_df, partition_offset = _range_partition_and_sort(rows, order, weight)
    local_sum = f"sum({weight}) OVER (PARTITION BY _range ORDER BY _place) - ({weight})"
    return sorted_df.selectExpr(
        _ORIGINAL_COLUMNS, f"{partition_offset} + {local_sum} AS {quoted(name)}"
    )


def _range_partition_and_sort(
    rows: DataFrame, order: Order, weight: str
) -> tuple[DataFrame, str]:
    """Return the sorted rows with ``_range`` and ``_place``, and a SQL offset expression.

    The offset is the total weight of all preceding partitions.
    """
    position_columns = aliased_columns(
        _range="spark_partition_id()", _place=_ROW_INDEX_IN_PARTITION
    )
    sorted_df = checkpointed(rows.orderBy(*order).select("*", *position_columns))
    num_partitions = sorted_df.rdd.getNumPartitions()
    if num_partitions <= 1:
        return sorted_df, "0L"
    weights = dict(
        sorted_df.groupBy("_range")
        .agg(*aliased_columns(weight=f"sum({weight})"))
        .collect()
    )
    offsets = accumulate(
        (weights.get(index, 0) for index in range(num_partitions)), initial=0
    )
    return sorted_df, f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"

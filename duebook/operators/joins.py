"""Skew-tolerant many-to-one joins and size-checked broadcast joins."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from duebook.functions.sql import aliased_columns
from duebook.runtime import run_concurrently, get_shuffle_partitions

# Hot keys are split into salt buckets, sized so an average shuffle partition holds about this many.
_SALT_BUCKETS_PER_PARTITION = 64

# A task can easily handle fewer rows than this, regardless of their share of the data.
MIN_SALT_BUCKET_ROWS = 20_000

# Maximum number of keys to salt. Any other key holds under 0.1% of the rows and is joined unsalted,
# with Spark's adaptive skew join handling as a fallback.
_MAX_HOT_KEYS = 1000

# Per-task sketches are merged in groups of this size before the final merge.
_SUMMARIES_PER_MERGE = 512

# Dimension column holding the number of fact rows that reference each key.
FACT_COUNT_COLUMN = "fact_rows"

# Maps each hot key's hash to its number of salt buckets.
HotKeys = Mapping[int, int]

# Maximum broadcast size, measured as serialized JSON.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure ``rows`` and return whether they fit within the broadcast limit."""
    size_bytes = rows.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return size_bytes <= BROADCAST_LIMIT_BYTES


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find join keys with too many rows for a single task.

    Scans the key columns once, using a fixed-size sketch per task.
    """
    candidates_df = find_frequent_values(
        rows, [], _key_hash(keys), _MAX_HOT_KEYS, 8 * _MAX_HOT_KEYS
    )
    frequent = candidates_df.orderBy(desc("estimate")).take(_MAX_HOT_KEYS)
    row_count = frequent[0]["total"] if frequent else 0
    return _compute_salt_counts(
        [row[:2] for row in frequent], row_count, rows.sparkSession
    )


def find_frequent_values(
    rows: DataFrame,
    group_columns: Sequence[str],
    value: str,
    count: int,
    max_items_tracked: int,
) -> DataFrame:
    """Return candidates for the ``count`` most frequent non-null values in each group.

    The output has ``value``, its frequency ``estimate``, the group's ``total`` and the group
    columns. Sketches are merged in two levels, so no task reads every sketch of a large scan.
    """
    merge_group = f"spark_partition_id() DIV {_SUMMARIES_PER_MERGE}"
    return (
        rows.selectExpr(*group_columns, f"{value} AS value", f"{merge_group} AS lane")
        .groupBy(*group_columns, "lane")
        .agg(
            *aliased_columns(
                leaders=f"approx_top_k(value, {count}, {max_items_tracked})",
                size="count(*)",
            )
        )
        .groupBy(*group_columns)
        .agg(
            *aliased_columns(
                leaders="flatten(collect_list(leaders))", total="sum(size)"
            )
        )
        .selectExpr("*", "inline(leaders) AS (value, seen)")
        .groupBy("value", "total", *group_columns)
        .agg(*aliased_columns(estimate="sum(seen)"))
        .select("value", "estimate", "total", *group_columns)
    )


def hot_among(counts: DataFrame, keys: Sequence[str], count: str) -> HotKeys:
    """Like ``find_hot_keys``, but use precomputed per-key row counts from the ``count`` column."""
    candidates_df = counts.filter(f"{count} > {MIN_SALT_BUCKET_ROWS}").orderBy(
        desc(count)
    )
    frequent = candidates_df.selectExpr(_key_hash(keys), count).take(_MAX_HOT_KEYS)
    row_count = counts.selectExpr(f"sum({count})").first()[0] if frequent else 0
    return _compute_salt_counts(frequent, row_count, counts.sparkSession)


def _compute_salt_counts(
    frequent: Sequence[tuple], row_count: int, spark: SparkSession
) -> HotKeys:
    total_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    bucket_size = max(row_count / total_buckets, MIN_SALT_BUCKET_ROWS)
    return {
        key: math.ceil(count / bucket_size)
        for key, count in frequent
        if count > bucket_size
    }


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each row to the dimension row with the same ``keys``, salting the hot keys.

    Rows with a hot key are distributed by the hash of ``salt_columns``, and only the dimension rows
    for hot keys are replicated. Rows with a null in their key never match and are always salted.
    The choice of hot keys does not affect the result. Pass ``hot`` from ``find_hot_keys`` or
    ``hot_among`` when ``rows`` is expensive to recompute.
    """
    _require_same_types(rows, dimension, keys)
    if hot is None:
        hot = find_hot_keys(rows, keys)
    key_hash, num_buckets = _key_hash(keys), "1"
    if hot:
        hot_hashes = ", ".join(f"{key}L" for key in hot)
        buckets_by_hash = ", ".join(f"{key}L, {count}" for key, count in hot.items())
        num_buckets = (
            f"IF({key_hash} IN ({hot_hashes}), map({buckets_by_hash})[{key_hash}], 1)"
        )

    # Put the salted hash first in the join keys: Spark's fast prefix sort only helps when the
    # first eight bytes differ.
    def add_salted_key(df: DataFrame, salt: str) -> DataFrame:
        with_salt_df = df.selectExpr("*", f"{salt} AS _salt")
        return with_salt_df.selectExpr(
            "* EXCEPT (_salt)", f"{key_hash} ^ _salt AS _slice"
        )

    salt_hash = f"hash({', '.join(salt_columns)})"
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salted_df = add_salted_key(
        rows, f"IF({has_null_key}, {salt_hash}, pmod({salt_hash}, {num_buckets}))"
    )
    replicated_df = add_salted_key(
        dimension, f"explode(sequence(0, {num_buckets} - 1))"
    )
    return salted_df.join(replicated_df, ["_slice", *keys], how).drop("_slice")


def join_dimensions(
    rows: DataFrame,
    dimensions: Mapping[str, DataFrame],
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Apply ``salted_join`` to several dimensions, keyed by join column name.

    The dimensions are materialized and include ``FACT_COUNT_COLUMN``, so ``rows`` is read only once.
    """
    hot_key_jobs = [
        partial(hot_among, counts, [key], FACT_COUNT_COLUMN)
        for key, counts in dimensions.items()
    ]
    for key, hot in zip(dimensions, run_concurrently(rows.sparkSession, *hot_key_jobs)):
        rows = salted_join(
            rows, dimensions[key].drop(FACT_COUNT_COLUMN), [key], salt_columns, how, hot
        )
    return rows


def broadcast_or_salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Use a broadcast join if the dimension fits the size limit, otherwise ``salted_join``."""
    if fits_broadcast(dimension):
        return rows.join(broadcast(dimension), list(keys), how)
    return salted_join(rows, dimension, keys, salt_columns, how, hot)


def with_group_minimum(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add a column ``name`` with the minimum ``value`` for each row's ``key``.

    A window over the key would sort a whole group in one task. Instead, each group is salted by
    the hash of its values and only the partial minima are combined. ``rows`` is read twice and
    should be unique on key and value.
    """
    num_buckets = get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.selectExpr("*", f"pmod(hash({value}), {num_buckets}) AS _salt")
    minima_df = (
        salted_df.groupBy(key, "_salt")
        .agg(F.min(value).alias(name))
        .withColumn(name, F.min(name).over(Window.partitionBy(key)))
    )
    return salted_df.join(minima_df, [key, "_salt"]).drop("_salt")


def _require_same_types(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if the join key types differ, as equal values would hash differently and not match."""
    row_types, dimension_types = (
        [dict(df.dtypes)[key] for key in keys] for df in (rows, dimension)
    )
    if row_types != dimension_types:
        raise TypeError(
            f"{list(keys)} are {row_types} in the rows, but {dimension_types} in the dimension"
        )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"

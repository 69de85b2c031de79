"""Exact medians for groups with too many rows or distinct values for a single task."""

from pyspark.sql import DataFrame

from duebook.functions.sql import aliased_columns

# Buckets are about 0.4% wide, so a few thousand cover every possible amount.
_BUCKETS_PER_LOG_UNIT = 256


def compute_lower_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Return each ``key`` with its ``row_count`` and the ``median`` of ``value``.

    Values must be positive. For an even count, the lower of the two middle values is used.
    A log-scale histogram locates the bucket containing the median, so only that bucket's distinct
    values are sorted.
    """
    value_counts_df = (
        rows.groupBy(key, value)
        .agg(*aliased_columns(copies="count(*)"))
        .selectExpr("*", f"floor(ln({value}) * {_BUCKETS_PER_LOG_UNIT}) AS band")
    )
    median_buckets_df = (
        value_counts_df.groupBy(key, "band")
        .agg(*aliased_columns(in_band="sum(copies)"))
        .selectExpr(
            "*",
            f"sum(in_band) OVER (PARTITION BY {key}) AS row_count",
            f"sum(in_band) OVER (PARTITION BY {key} ORDER BY band) - in_band AS below",
        )
        .selectExpr("*", "(row_count + 1) DIV 2 - below AS rank_in_band")
        .filter("rank_in_band BETWEEN 1 AND in_band")
    )
    return (
        value_counts_df.join(median_buckets_df, [key, "band"])
        .selectExpr(
            "*",
            f"sum(copies) OVER (PARTITION BY {key}, band ORDER BY {value}) AS reached",
        )
        .filter("reached >= rank_in_band AND reached - copies < rank_in_band")
        .selectExpr(key, "row_count", f"{value} AS median")
    )

"""Approximate aggregations that use fixed-size sketches to avoid shuffling raw values."""

from pyspark.sql import DataFrame

from duebook.functions.dates import days_delay, month_start, utc_date
from duebook.functions.sql import literal, aliased_columns, stack_rows
from duebook.operators.joins import find_frequent_values

FREQUENT_KEY_COLUMNS = ("policy_id", "customer_id", "postal_code")

# 2 ** 14 HyperLogLog registers take 16 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# With this many counters, the frequency error is at most 0.09% of the row count.
_MAX_ITEMS_TRACKED = 4096


def customer_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer ids per region and UTC month of ``received_at``."""
    # Prefix every id because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(concat('#', customer_id), {_HLL_LG_CONFIG_K})"
    return (
        records.filter("customer_id IS NOT NULL")
        .groupBy(
            "feed_region",
            *aliased_columns(month_start=month_start(utc_date("received_at"))),
        )
        .agg(*aliased_columns(sketch=sketch_expr))
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge ``customer_sketches`` into distinct counts by region, by month, by both and overall."""
    estimate_expr = "hll_sketch_estimate(hll_union_agg(sketch))"
    scope_expr = """CASE
        WHEN grouping(month_start) = 1 THEN 'region'
        WHEN grouping(feed_region) = 1 THEN 'month'
        ELSE 'region_month' END"""
    grouping_sets = [["feed_region", "month_start"], ["feed_region"], ["month_start"]]
    grouped_df = sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *aliased_columns(scope=scope_expr, customers=estimate_expr)
    )
    overall_df = sketches.select(
        *aliased_columns(scope="'all'", customers=estimate_expr)
    )
    return grouped_df.unionByName(overall_df, allowMissingColumns=True).selectExpr(
        "scope", "feed_region", "month_start", "customers"
    )


def estimate_delay_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay in days of each product's late payments."""
    quantiles_expr = f"percentile_approx({days_delay()}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    return (
        records.filter(f"policy_id IS NOT NULL AND {days_delay()} > 0")
        .groupBy("policy_id")
        .agg(*aliased_columns(late_rows="count(*)", days=quantiles_expr))
        .selectExpr(
            "policy_id",
            "late_rows",
            "days[0] AS p50",
            "days[1] AS p90",
            "days[2] AS p99",
        )
    )


def estimate_frequent_keys(records: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Estimate which ``FREQUENT_KEY_COLUMNS`` values occur in at least ``min_share`` of the rows.

    A single scan builds a frequent-items sketch per column. Nulls are neither listed nor counted.
    """
    unpivot_expr = stack_rows(
        [f"{literal(name)}, {name}" for name in FREQUENT_KEY_COLUMNS]
    )
    unpivoted_df = records.selectExpr(
        f"{unpivot_expr} AS (column_name, key_value)"
    ).dropna()
    return (
        find_frequent_values(
            unpivoted_df,
            ["column_name"],
            "key_value",
            int(4 / min_share),
            _MAX_ITEMS_TRACKED,
        )
        .filter(f"estimate >= {min_share} * total")
        .selectExpr(
            "column_name",
            "value AS key_value",
            "estimate AS estimated_rows",
            "total AS total_rows",
        )
    )

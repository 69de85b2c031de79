"""Summary metrics for the staging steps."""

from pyspark.sql import DataFrame

from duebook.functions.amounts import total
from duebook.functions.dates import days_delay
from duebook.functions.sql import literal, literal_list, aliased_columns
from duebook.layout import CANONICAL_TYPES
from duebook.staging.canonical import MISSING_KEY_COUNTS
from duebook.staging.cleaning import CLEANED_DATE_COLUMNS, hash_columns


def _with_row_count(
    summary_df: DataFrame, alias: str, df: DataFrame, row_count: int | None
) -> DataFrame:
    if row_count is not None:
        return summary_df.selectExpr(f"{row_count:d}L AS {alias}", "*")
    return summary_df.select(df.selectExpr("count(*)").scalar().alias(alias), "*")


def _string_array_sql(values: list[str]) -> str:
    return f"CAST(array({literal_list(values)}) AS ARRAY<STRING>)"


def summarize_cleaning(
    combined_df: DataFrame, cleaned_df: DataFrame, input_count: int | None = None
) -> DataFrame:
    """Return row counts before and after cleaning, and the parsed and hashed column names.

    Pass a precomputed ``input_count`` to avoid rescanning ``combined_df``.
    """
    date_columns = [name for name in CLEANED_DATE_COLUMNS if name in cleaned_df.columns]
    counts_df = cleaned_df.selectExpr("count(*) AS cleaned_rows")
    return _with_row_count(
        counts_df, "input_rows", combined_df, input_count
    ).selectExpr(
        "*",
        "input_rows - cleaned_rows AS duplicates_dropped",
        f"{_string_array_sql(date_columns)} AS parsed_date_columns",
        f"{_string_array_sql(hash_columns(cleaned_df.columns))} AS hash_columns",
    )


def summarize_standardizing(
    staged_df: DataFrame, standardized_df: DataFrame, input_count: int | None = None
) -> DataFrame:
    """Return row counts before and after standardization, and missing-value counts per key.

    Pass a precomputed ``input_count`` to avoid rescanning ``staged_df``.
    """
    counts_df = standardized_df.select(
        *aliased_columns(rows_out="count(*)", **MISSING_KEY_COUNTS)
    )
    return _with_row_count(counts_df, "rows_in", staged_df, input_count)


def compute_output_metrics(
    stage: str, df: DataFrame, by_day: bool, canonical: bool
) -> DataFrame:
    """Compute reconciliation metrics for a stage's output table.

    Returns an ``all`` row with overall totals, plus one row per day if ``by_day`` is set. Metrics
    other than ``row_count`` are null unless ``canonical`` is set. Daily metrics roll up into
    ``all``, so a single scan produces both.
    """
    string_columns = [
        name for name, data_type in CANONICAL_TYPES.items() if data_type == "string"
    ]
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in CANONICAL_TYPES)
    text_length_sql = " + ".join(
        f"coalesce(length({name}), 0)" for name in string_columns
    )
    metric_exprs = {
        "null_cells": f"coalesce(sum({null_count_sql}), 0)",
        "text_length": f"coalesce(sum({text_length_sql}), 0)",
        "premium_total": total("premium_amt"),
        "delay_total": f"sum({days_delay()})",
    }
    rollup_exprs = {
        "null_cells": "coalesce(sum(null_cells), 0)",
        "text_length": "coalesce(sum(text_length), 0)",
        "premium_total": total("premium_total"),
        "delay_total": "sum(delay_total)",
    }
    if not canonical:
        metric_exprs = rollup_exprs = dict.fromkeys(metric_exprs, "NULL")
    metric_aggs = aliased_columns(row_count="count(*)", **metric_exprs)
    if by_day:
        daily_df = df.groupBy("detected_day").agg(*metric_aggs)
        rollup_aggs = aliased_columns(
            detected_day="'all'",
            row_count="coalesce(sum(row_count), 0)",
            **rollup_exprs,
        )
        metrics_df = daily_df.select(*rollup_aggs).union(daily_df)
    else:
        metrics_df = df.select(*aliased_columns(detected_day="'all'"), *metric_aggs)
    return metrics_df.selectExpr(f"{literal(stage)} AS stage", "*")

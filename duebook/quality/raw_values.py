"""Audits of the combined feed's raw string values, before cleaning masks quality issues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.functions import codes
from duebook.functions.amounts import parsed_amount
from duebook.functions.dates import parsed_date
from duebook.functions.sql import (
    literal,
    literal_list,
    aliased_columns,
    quoted,
    stack_rows,
)
from duebook.functions.text import PLACEHOLDERS, trimmed, unless_placeholder
from duebook.layout import COLUMN_ALIASES, AMOUNT_COLUMNS, DATE_COLUMNS


def _unpivot_columns(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot string columns into rows of column name, raw value and trimmed value."""
    stack_expr = stack_rows([f"{literal(name)}, {quoted(name)}" for name in columns])
    unpivoted_df = df.selectExpr(
        *id_columns, f"{stack_expr} AS (column_name, raw_value)"
    )
    return unpivoted_df.selectExpr("*", f"{trimmed('raw_value')} AS value")


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _with_aliases(columns: Sequence[str]) -> list[str]:
    return [
        name for column in columns for name in (column, *COLUMN_ALIASES.get(column, ()))
    ]


def parse_problems(combined_df: DataFrame) -> DataFrame:
    """Return populated date and amount values that fail to parse, which cleaning would null out."""
    date_columns = _with_aliases(DATE_COLUMNS)
    amount_columns = _with_aliases(AMOUNT_COLUMNS)
    columns_to_parse = [
        name
        for name in _get_string_columns(combined_df)
        if name in date_columns + amount_columns
    ]
    is_date = f"column_name IN ({literal_list(date_columns)})"
    is_unparseable = f"""CASE
        WHEN value IS NULL OR value IN ({literal_list(PLACEHOLDERS)}) THEN false
        WHEN {is_date} THEN {parsed_date("value")} IS NULL
        ELSE {parsed_amount("value")} IS NULL END"""
    return (
        _unpivot_columns(combined_df, ["row_id", "source_file"], columns_to_parse)
        .filter(is_unparseable)
        .selectExpr(
            "row_id",
            "column_name",
            "source_file",
            "raw_value",
            f"IF({is_date}, 'bad_date', 'bad_amount') AS issue",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every string column for missing values, padding, cardinality and length in one scan.

    ``top_value`` is the most frequent trimmed value; ties resolve to the lowest value.
    """
    columns = _get_string_columns(df)
    value_counts_df = (
        _unpivot_columns(df, [], columns)
        .groupBy("column_name", *aliased_columns(value=unless_placeholder("value")))
        .agg(*aliased_columns(copies="count(*)", padded="count_if(value != raw_value)"))
    )
    zero_counts_df = df.sparkSession.sql(
        f"SELECT explode(array({literal_list(columns)})), NULL, 0, 0"
    )
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    measures = aliased_columns(
        missing_rows="sum(copies) FILTER (WHERE value IS NULL)",
        filled_rows=f"coalesce(sum(copies) {non_null_filter}, 0)",
        padded_rows=f"coalesce(sum(padded) {non_null_filter}, 0)",
        distinct_values="count(value)",
        max_length="max(length(value))",
        top_value=f"min_by(value, struct(-copies, value)) {non_null_filter}",
        top_rows=f"coalesce(max(copies) {non_null_filter}, 0)",
    )
    return value_counts_df.union(zero_counts_df).groupBy("column_name").agg(*measures)


def summarize_country_spellings(combined_df: DataFrame) -> DataFrame:
    """Report whether country standardization recognizes each country key or just overwrites it."""
    measures = aliased_columns(
        rule=codes.classify_country("country_key"),
        row_count="sum(copies)",
        spellings="count(DISTINCT country)",
        files="count(DISTINCT source_file)",
    )
    return (
        combined_df.groupBy("country", "source_file")
        .agg(*aliased_columns(copies="count(*)"))
        .selectExpr("*", f"{codes.country_key('country')} AS country_key")
        .groupBy("country_key")
        .agg(*measures)
    )

"""Transformations that rename, merge or normalize DataFrame columns.

Transformations that take column names skip missing and non-string columns, so they can be applied
to any feed and are safe to reapply.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from duebook.functions import text
from duebook.functions.amounts import parsed_amount
from duebook.functions.dates import FEED_DATE_FORMATS, parsed_date
from duebook.functions.headers import build_staging_column_names, get_base_column_name
from duebook.functions.sql import first_non_null, quoted

# Cannot collide with a feed column, because normalized names contain no spaces.
_REWRITTEN_COLUMN = quoted("rewritten values")


def rewrite_text(
    rows: DataFrame, columns: Collection[str], *rules: Callable[[str], str]
) -> DataFrame:
    """Apply rules from ``duebook.functions``, in order, to the named string columns.

    The rules run over a single array of the values. On a wide feed, per-column expressions would
    generate a Java method too large to JIT-compile, leaving the JVM to interpret it.
    """
    string_columns = [
        name for name, dtype in rows.dtypes if dtype == "string" and name in columns
    ]
    if not string_columns:
        return rows
    values = f"array({', '.join(map(quoted, string_columns))})"
    for rule in rules:
        values = f"transform({values}, value -> {rule('value')})"
    replacements = {
        name: f"{_REWRITTEN_COLUMN}[{index}] AS {quoted(name)}"
        for index, name in enumerate(string_columns)
    }
    return rows.selectExpr("*", f"{values} AS {_REWRITTEN_COLUMN}").selectExpr(
        *(replacements.get(name, quoted(name)) for name in rows.columns)
    )


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Normalize column names, resolving collisions with the suffixes ``_1``, ``_2``, etc."""
    names = build_staging_column_names(rows.columns, twins=rows.columns)
    return rows if names == rows.columns else rows.toDF(*names)


def group_duplicate_columns(columns: Sequence[str]) -> dict[str, list[str]]:
    """Map each base column name to itself and its suffixed duplicates, in suffix order."""
    groups: dict[str, list[str]] = {
        name: [] for name in columns if get_base_column_name(name, columns) == name
    }
    for name in sorted(columns, key=lambda name: (len(name), name)):
        groups[get_base_column_name(name, columns)].append(name)
    return groups


def merge_duplicate_columns(rows: DataFrame) -> DataFrame:
    """Coalesce each column and its suffixed duplicates to the first non-missing value, trimmed."""
    merged_exprs = {
        name: (
            first_non_null(text.usable(quoted(column)) for column in group)
            if group[1:]
            else quoted(name)
        )
        for name, group in group_duplicate_columns(rows.columns).items()
    }
    if len(merged_exprs) == len(rows.columns):
        return rows
    return rows.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in merged_exprs.items())
    )


def nullify(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace '', ``nan`` and ``None`` with null, without trimming."""
    return rewrite_text(rows, columns, text.unless_placeholder)


def trim_and_nullify(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Trim whitespace, then replace '', ``nan`` and ``None`` with null."""
    return rewrite_text(rows, columns, text.trimmed, text.unless_placeholder)


def title_case(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Convert to title case, treating each run of letters as a word."""
    return rewrite_text(rows, columns, text.title_cased)


def parse_dates(
    rows: DataFrame,
    columns: Collection[str],
    formats: Sequence[str] = FEED_DATE_FORMATS,
) -> DataFrame:
    """Parse strings as dates; invalid dates and values that match no format become null."""
    return rewrite_text(
        rows, columns, text.trimmed, partial(parsed_date, formats=formats)
    )


def parse_amounts(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Parse strings as decimals with scale 2; non-numeric values become null."""
    return rewrite_text(rows, columns, parsed_amount)

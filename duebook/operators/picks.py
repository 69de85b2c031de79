"""Deduplication to one row per key.

Uses an aggregation instead of a ranking window: each input partition shuffles at most one candidate
per key, so a heavily skewed key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.functions.sql import aliased_columns, quoted, struct_of

# Either one non-null SQL expression, or a sequence of expressions in which nulls sort first.
RowOrder = str | Sequence[str]


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: RowOrder,
    columns: Sequence[str] | None = None,
    **aggregations: str,
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    ``columns`` are SQL expressions and default to all non-key columns. Null keys are grouped like
    any other value. ``aggregations`` are additional aggregates over all rows of each key.
    """
    return _select_row_per_key("min_by", rows, keys, order, columns, **aggregations)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: RowOrder,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last row for each key, sorted by ``order``; see ``first_per_key``."""
    return _select_row_per_key("max_by", rows, keys, order, columns)


def _select_row_per_key(
    agg_function: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: RowOrder,
    columns: Sequence[str] | None,
    **aggregations: str,
) -> DataFrame:
    if columns is None:
        columns = [quoted(name) for name in rows.columns if name not in keys]
    sort_key = order if isinstance(order, str) else struct_of(order)
    agg_columns = aliased_columns(
        picked=f"{agg_function}({struct_of(columns)}, {sort_key})", **aggregations
    )
    return (
        rows.groupBy(*keys)
        .agg(*agg_columns)
        .selectExpr(*map(quoted, keys), "picked.*", *aggregations)
    )

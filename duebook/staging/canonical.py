"""Standardize staged feeds to the canonical schema of 26 typed columns."""

from collections.abc import Collection, Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions import codes
from duebook.functions.amounts import parsed_amount
from duebook.functions.dates import FEED_DATE_FORMATS, parsed_date
from duebook.functions.lineage import day_sort_keys
from duebook.functions.sql import (
    first_non_null,
    matching_labels,
    aliased_columns,
    quoted,
)
from duebook.layout import (
    COLUMN_ALIASES,
    AMOUNT_COLUMNS,
    CANONICAL_COLUMNS,
    CANONICAL_TYPES,
    DATE_COLUMNS,
    HOLDING_KEY,
    RECORD_TYPES,
)
from duebook.operators.joins import broadcast_or_salted_join
from duebook.operators.numbering import total_before
from duebook.staging import columns
from duebook.staging.layouts import ORIGIN_COLUMNS

HOME_COUNTRY = "United States"

# Row ID and lineage columns, passed through unchanged during standardization.
TRACKING_COLUMNS = ("row_id", "record_id", *ORIGIN_COLUMNS, "feed_day")

MISSING_KEY_COUNTS = {
    f"missing_{key}": f"count_if({key} IS NULL)" for key in HOLDING_KEY
}


def standardize(
    staged: DataFrame,
    keep: Sequence[str] = TRACKING_COLUMNS,
    aliases: Mapping[str, Sequence[str]] = COLUMN_ALIASES,
    date_formats: Sequence[str] = FEED_DATE_FORMATS,
) -> DataFrame:
    """Select any ``keep`` columns present, followed by the canonical columns, preserving all rows.

    Each canonical column takes the first non-null trimmed value among its own name and its
    aliases. That value is then cast; a failed cast yields null rather than falling back to the
    next alias. This is a projection, so it also works on streaming DataFrames.
    """
    staged = columns.normalize_headers(staged)
    column_groups = columns.group_duplicate_columns(staged.columns)
    source_columns = {
        name: [
            column
            for alias in (name, *aliases.get(name, ()))
            for column in column_groups.get(alias, ())
        ]
        for name in CANONICAL_COLUMNS
    }
    string_columns = {name for name, dtype in staged.dtypes if dtype == "string"}

    # Source columns already cast by an earlier stage take precedence over string columns.
    coalesce_exprs, output_exprs = [], []
    for name, dtype in CANONICAL_TYPES.items():
        string_sources = [
            quoted(column)
            for column in source_columns[name]
            if column in string_columns
        ]
        typed_sources = [
            quoted(column)
            for column in source_columns[name]
            if column not in string_columns
        ]
        coalesce_exprs.append(f"{first_non_null(string_sources)} AS {name}")
        if typed_sources:
            coalesce_exprs.append(
                f"CAST({first_non_null(typed_sources)} AS {dtype}) AS typed_{name}"
            )
        output_exprs.append(
            f"coalesce(typed_{name}, {name}) AS {name}" if typed_sources else name
        )

    passthrough_columns = [name for name in keep if name in staged.columns]
    return (
        columns.trim_and_nullify(
            staged, set(chain.from_iterable(source_columns.values()))
        )
        .selectExpr(*passthrough_columns, *coalesce_exprs)
        .transform(columns.parse_dates, DATE_COLUMNS, date_formats)
        .transform(columns.parse_amounts, AMOUNT_COLUMNS)
        .selectExpr(*passthrough_columns, *output_exprs)
    )


def _try_cast_sql(expr: str, dtype: str) -> str:
    if dtype == "date":
        return parsed_date(expr)
    if dtype.startswith("decimal"):
        return parsed_amount(expr, dtype)
    return f"try_cast({expr} AS {dtype})"


def to_master_schema(standardized_df: DataFrame) -> DataFrame:
    """Conform a standardized DataFrame to the master schema used by all downstream jobs.

    ``row_id`` becomes ``record_id`` and ``detected_day`` becomes the numeric ``feed_day``. Dates
    and amounts staged as strings are cast back to their types; string fields are unchanged. Data
    loaded file by file has no IDs, so they are assigned in the same order as in a full load.
    """
    if not {"row_id", "record_id"} & set(standardized_df.columns):
        standardized_df = _with_row_ids(standardized_df)
    staged_types = dict(standardized_df.dtypes)
    staged_names = {"record_id": "row_id", "feed_day": "detected_day"}

    def build_cast_expr(name: str, dtype: str) -> str:
        source = name if name in staged_types else staged_names.get(name)
        if staged_types.get(source) == "string" and dtype != "string":
            return _try_cast_sql(f"trim({source})", dtype)
        return f"CAST({source if source in staged_types else 'NULL'} AS {dtype})"

    return standardized_df.selectExpr(
        *(
            f"{build_cast_expr(name, dtype)} AS {name}"
            for name, dtype in RECORD_TYPES.items()
        )
    )


def _with_row_ids(rows: DataFrame) -> DataFrame:
    """Assign row IDs from per-file offsets ordered by day and path, without sorting the rows."""
    file_key = ["source_file", "detected_day"]
    files_df = rows.groupBy(*file_key).agg(*aliased_columns(last_row="max(row_no)"))
    load_order = [
        F.expr(key) for key in (*day_sort_keys("detected_day"), "source_file")
    ]
    offsets_df = total_before(files_df, load_order, "last_row", "ids_before")
    joined_df = broadcast_or_salted_join(rows, offsets_df, file_key, ["row_no"])
    return joined_df.selectExpr(*rows.columns, "ids_before + row_no AS row_id")


def standardize_country(
    rows: DataFrame,
    label: str = HOME_COUNTRY,
    rules: Collection[str] = codes.COUNTRY_RULES,
) -> DataFrame:
    """Normalize the ``country`` column to ``label``.

    By default all values are replaced, including foreign countries and nulls, because the insurer
    only operates domestically. Pass ``rules=["known"]`` to replace only recognized spellings.
    """
    return rows.withColumn(
        "country", F.expr(codes.relabel_country("country", label, rules))
    )


def find_missing_keys(rows: DataFrame, keys: Sequence[str] = HOLDING_KEY) -> DataFrame:
    """Return rows with null keys, once per null key, with an ``issue`` column identifying it."""
    null_checks = {f"missing_{key}": f"{key} IS NULL" for key in keys}
    return rows.filter(" OR ".join(null_checks.values())).selectExpr(
        "*", f"explode({matching_labels(null_checks)}) AS issue"
    )

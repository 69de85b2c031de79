"""Build full customer names for feeds that split them across columns.

Standardization treats the first name as an alias of the customer name and keeps only that part.
Apply these transformations first to preserve the rest. They also trim the name columns they read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.functions.sql import first_non_null, quoted
from duebook.functions.text import concat_non_null
from duebook.staging.columns import trim_and_nullify, group_duplicate_columns

_FIRST = "customer_first_name"
_MIDDLE = "customer_middle_name"
_LAST = "customer_last_name"


def add_composed_name(rows: DataFrame, output: str = "composed_name") -> DataFrame:
    """Add the source name, falling back to the concatenated first and last name."""
    rows, (source_name, first, last) = _normalize_and_coalesce(
        rows, "customer_name", _FIRST, _LAST
    )
    return rows.withColumn(
        output, expr(first_non_null([source_name, concat_non_null([first, last])]))
    )


def add_full_name(rows: DataFrame, output: str = "full_name") -> DataFrame:
    """Add the concatenated first, middle and last name, or the source name if all are missing."""
    rows, (first, middle, last, *source_names) = _normalize_and_coalesce(
        rows, _FIRST, _MIDDLE, _LAST, "customer_name", "customer_full_name", "customer"
    )
    return rows.withColumn(
        output,
        expr(first_non_null([concat_non_null([first, middle, last]), *source_names])),
    )


def _normalize_and_coalesce(
    rows: DataFrame, *names: str
) -> tuple[DataFrame, list[str]]:
    """Normalize the named columns and their duplicates; build a coalesce expression per name."""
    groups = group_duplicate_columns(rows.columns)
    selected_groups = [groups.get(name, []) for name in names]
    normalized_df = trim_and_nullify(
        rows, [column for group in selected_groups for column in group]
    )
    return normalized_df, [
        first_non_null(map(quoted, group)) for group in selected_groups
    ]

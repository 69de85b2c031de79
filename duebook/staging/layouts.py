"""Align columns across files with different headers.

Headers are treated as data rather than schema. Column positions are resolved once per file and
used to index its rows, so one query plan reads any number of layouts in a single scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.functions import headers
from duebook.functions.sql import literal_list
from duebook.functions.text import usable
from duebook.layout import COLUMN_ALIASES, CANONICAL_COLUMNS, LINEAGE_COLUMNS
from duebook.staging.cleaning import ABSENT_COLUMN, DERIVED_COLUMNS, ROW_HASH_COLUMNS
from duebook.staging.files import explode_rows

# The normalized names of all canonical columns and their aliases.
KNOWN_COLUMN_NAMES = tuple(
    dict.fromkeys(
        name
        for canonical in CANONICAL_COLUMNS
        for name in (canonical, *COLUMN_ALIASES.get(canonical, ()))
    )
)

# All column names referenced by a rule. Only these become columns of a combined table.
RULE_COLUMN_NAMES = (
    *KNOWN_COLUMN_NAMES,
    "customer_middle_name",
    "payment_date",
    *DERIVED_COLUMNS,
)

# The columns that identify the source of a combined row.
ORIGIN_COLUMNS = (
    "source_file",
    "row_no",
    "feed_region",
    "detected_day",
    "batch_date",
    "received_at",
)

EXTRA_FIELDS_COLUMN = "other_columns"

# Header columns precede lineage columns, so values from the file take precedence.
_ALL_NAMES = f"concat({headers.normalize_header_names('header')}, array({literal_list(LINEAGE_COLUMNS)}))"
_ALL_CELLS = "concat(cells, array(source_file, feed_region, detected_day, batch_date))"


def _usable_cells_sql(positions: str) -> str:
    cells = f"transform({positions}, place -> all_cells[place])"
    return f"array_compact(transform({cells}, cell -> {usable('cell')}))"


def explode_header_fields(files: DataFrame) -> DataFrame:
    """Return one row per ``header`` field with its raw, normalized and unique name."""
    return files.selectExpr(
        "source_file", "header", f"{headers.normalize_header_names('header')} AS names"
    ).selectExpr(
        "source_file",
        f"inline(arrays_zip(sequence(1, size(header)), header, names,"
        f" {headers.disambiguate_header_names('names')}))"
        " AS (position, raw_name, normalized_name, unique_name)",
    )


def find_column_collisions(bodies: DataFrame) -> DataFrame:
    """Return one row per data row and duplicated normalized column name.

    ``value`` is the leftmost non-missing value; ``conflict`` flags differing non-missing values.
    """
    groups = f"""transform(
        array_distinct(names),
        name -> struct(name AS column_name, {headers.find_name_positions("name", "names")} AS places))"""
    return (
        bodies.selectExpr("*", f"{_ALL_NAMES} AS names")
        .selectExpr(
            "*", f"filter({groups}, each -> size(each.places) > 1) AS collisions"
        )
        .transform(explode_rows)
        .selectExpr("source_file", "row_no", "collisions", f"{_ALL_CELLS} AS all_cells")
        .selectExpr(
            "source_file",
            "row_no",
            "inline(transform(collisions, each ->"
            f" struct(each.column_name, {_usable_cells_sql('each.places')} AS candidates)))",
        )
        .selectExpr(
            "* EXCEPT (candidates)",
            "get(candidates, 0) AS value",
            "size(array_distinct(candidates)) > 1 AS conflict",
        )
    )


def align_columns_by_name(
    bodies: DataFrame,
    names: Sequence[str],
    keep: Sequence[str] = (),
    cells: str = "cells",
) -> DataFrame:
    """Return one row per data row, with ``keep``, its lineage and a column for each of ``names``.

    Columns missing from a file are null. Duplicate columns are coalesced to the leftmost
    non-missing value, so a file's own region takes precedence over the path-derived one. ``cells``
    is a SQL expression that can transform a row's cells before they are merged.

    All remaining columns are merged the same way and stored by name in one JSON object. Values
    that cleaning would nullify in these columns are already null here, so two rows have equal
    objects if and only if their cleaned values are equal. ``absent_columns`` tells cleaning which
    inputs to its derived columns are missing from the row's source file.
    """
    target_names = f"array({literal_list(names)})"
    extra_names = f"array_except(slice(names, 1, size(header)), {target_names})"
    absent_names = f"nullif(array_join(array_except(array({literal_list(ROW_HASH_COLUMNS)}), names), ','), '')"

    # Higher-order functions are interpreted, so the per-row merge covers only duplicate names.
    # Merged values are prepended to the row's cells, so each column is a single index lookup.
    # Normalized names contain no commas, so they can be looked up in a comma-separated list.
    duplicate_names = "array_distinct(filter(names, (name, place) -> find_in_set(name, listed) <= place))"
    duplicate_positions = (
        f"transform(shared, name -> {headers.find_name_positions('name', 'names')})"
    )
    merged_values = (
        f"transform(shared_places, places -> get({_usable_cells_sql('places')}, 0))"
    )
    first_position = "name -> find_in_set(name, value_names) - 1"
    extra_fields = (
        "map_from_arrays(others, transform(other_places, place -> row_values[place]))"
    )
    return (
        bodies.selectExpr("*", f"{_ALL_NAMES} AS names")
        .selectExpr("*", "concat_ws(',', names) AS listed")
        .selectExpr("*", f"{extra_names} AS others", f"{duplicate_names} AS shared")
        .selectExpr("*", "concat_ws(',', shared, listed) AS value_names")
        .selectExpr(
            "*",
            f"{duplicate_positions} AS shared_places",
            f"transform({target_names}, {first_position}) AS wanted_places",
            f"transform(others, {first_position}) AS other_places",
            f"{absent_names} AS {ABSENT_COLUMN}",
        )
        .transform(explode_rows)
        .selectExpr("* EXCEPT (cells)", f"{cells} AS cells")
        .selectExpr("*", f"{_ALL_CELLS} AS all_cells")
        .selectExpr("*", f"concat({merged_values}, all_cells) AS row_values")
        .selectExpr(
            *keep,
            *ORIGIN_COLUMNS,
            *(
                f"get(row_values, wanted_places[{index}]) AS {name}"
                for index, name in enumerate(names)
            ),
            f"IF(size(others) > 0, to_json({extra_fields}), NULL) AS {EXTRA_FIELDS_COLUMN}",
            ABSENT_COLUMN,
        )
    )

"""Read and validate the manually maintained fee rule spreadsheet."""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.sql import matching_labels, struct_of
from duebook.functions.text import title_cased, trimmed
from duebook.layout import FEE_RULE_TYPES, to_ddl_schema
from duebook.operators.numbering import add_row_numbers
from duebook.sources.inputs import FEE_SHEET_SCHEMA
from duebook.sources.tables import CSV_OPTIONS

_INTEGER_PATTERN = "[0-9]+"
_DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the sheet's cells as strings, from Parquet or from a CSV export with a header row."""
    if not path.endswith(".csv"):
        return spark.read.schema(FEE_SHEET_SCHEMA).parquet(path)
    schema = to_ddl_schema(dict.fromkeys(FEE_RULE_TYPES, "string"))
    raw_df = (
        spark.read.options(**CSV_OPTIONS, enforceSchema=False).schema(schema).csv(path)
    )
    indexed_df = raw_df.selectExpr("*", "monotonically_increasing_id() AS line")
    return add_row_numbers(indexed_df, ["line"], "sheet_row", start=2).select(
        "sheet_row", *FEE_RULE_TYPES
    )


def _parse_number(text: str, pattern: str, column: str) -> str:
    """Cast text matching ``pattern`` to a rule column's type; a percent sign divides by 100."""
    numeric_text = rf"replace(regexp_extract({text}, r'^{pattern}\z', 0), '%', 'e-2')"
    return f"try_cast({numeric_text} AS {FEE_RULE_TYPES[column]})"


def _build_rule_struct() -> str:
    field_exprs = {
        name: _parse_number(f"filled.{name}", _INTEGER_PATTERN, name)
        for name in FEE_RULE_TYPES
    } | {
        "region": title_cased("filled.region"),
        "flat_fee": _parse_number(
            "translate(filled.flat_fee, ',$', '')", _DECIMAL_PATTERN, "flat_fee"
        ),
        "pct_fee": _parse_number("filled.pct_fee", f"{_DECIMAL_PATTERN}%?", "pct_fee"),
    }
    return struct_of(f"{expr} AS {name}" for name, expr in field_exprs.items())


_VALIDATION_CHECKS = {
    **{
        f"{name} is unreadable": f"filled.{name} IS NOT NULL AND rule.{name} IS NULL"
        for name in FEE_RULE_TYPES
    },
    "rule_id is missing": "filled.rule_id IS NULL",
    "due_month is not 1 to 12": "rule.due_month NOT BETWEEN 1 AND 12",
    "min_days exceeds max_days": "rule.min_days > rule.max_days",
    "pct_fee exceeds 100%": "rule.pct_fee > 1",
    "both fees are missing": "filled.flat_fee IS NULL AND filled.pct_fee IS NULL",
}


def validate_sheet(sheet: DataFrame) -> DataFrame:
    """Return each non-blank row with its ``status``, typed ``rule``, ``cells`` and ``reason``.

    Rows that fail validation are ``invalid``, with a reason and a null rule. The last valid row
    for each rule ID is ``loaded``; earlier ones are ``superseded``.
    """
    trimmed_cells = struct_of(
        f"nullif({trimmed(name)}, '') AS {name}" for name in FEE_RULE_TYPES
    )
    status_expr = """CASE
        WHEN reason IS NOT NULL THEN 'invalid'
        WHEN sheet_row = max(sheet_row) OVER (PARTITION BY rule.rule_id, reason) THEN 'loaded'
        ELSE 'superseded' END"""
    return (
        sheet.filter(trimmed(f"concat_ws('', {', '.join(FEE_RULE_TYPES)})") + " != ''")
        .selectExpr(
            "sheet_row",
            f"{struct_of(FEE_RULE_TYPES)} AS cells",
            f"{trimmed_cells} AS filled",
        )
        .selectExpr("*", f"{_build_rule_struct()} AS rule")
        .selectExpr(
            "*",
            f"nullif(array_join({matching_labels(_VALIDATION_CHECKS)}, '; '), '') AS reason",
        )
        .selectExpr(
            "sheet_row",
            f"{status_expr} AS status",
            "IF(reason IS NULL, rule, NULL) AS rule",
            "cells",
            "reason",
        )
    )

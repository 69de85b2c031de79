"""Build the fully cleaned master dataset, exported as text to downstream systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.codes import gender_label
from duebook.layout import AMOUNT_COLUMNS, DATE_COLUMNS
from duebook.staging import columns
from duebook.staging.canonical import standardize, standardize_country
from duebook.staging.cleaning import drop_repeats
from duebook.staging.names import add_full_name

EXPORT_COUNTRY = "USA"
EXPORT_DATE_FORMAT = "dd-MM-yyyy"


def normalize_gender(rows: DataFrame) -> DataFrame:
    """Map recognized gender values to ``Male`` or ``Female``, leaving others unchanged."""
    return rows.withColumn("gender", F.expr(gender_label("gender", otherwise="gender")))


def format_for_export(rows: DataFrame) -> DataFrame:
    """Format dates day first and amounts with two decimal places, preserving nulls."""
    date_exprs = {
        name: f"date_format({name}, '{EXPORT_DATE_FORMAT}')" for name in DATE_COLUMNS
    }
    amount_exprs = {name: f"CAST({name} AS STRING)" for name in AMOUNT_COLUMNS}
    return rows.withColumns(
        {name: F.expr(expr) for name, expr in (date_exprs | amount_exprs).items()}
    )


def deep_clean(combined: DataFrame) -> DataFrame:
    """Return records deduplicated across files and days, with full names and standardized codes."""
    return (
        columns.normalize_headers(combined)
        .transform(add_full_name, "customer_name")
        .transform(standardize, keep=["row_id"])
        .transform(normalize_gender)
        .transform(columns.title_case, ["marital_status", "region"])
        .transform(standardize_country, EXPORT_COUNTRY)
        .transform(drop_repeats)
        .transform(format_for_export)
    )

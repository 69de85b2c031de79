"""The star schema variant whose fact table references every dimension by a surrogate key.

Keys start at 1 in order of first appearance. A null id gets no dimension row and a null key.
Null address values are kept, so every payment has a location. ``fact_rows`` holds the fact count
per key, which lets a join detect hot keys without scanning the fact table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from duebook.functions.dates import date_key, late_days
from duebook.functions.sql import aliased_columns, struct_of
from duebook.layout import (
    ADDRESS_COLUMNS,
    AMOUNT_COLUMNS,
    PERSON_COLUMNS,
    POLICY_COLUMNS,
)
from duebook.operators.joins import FACT_COUNT_COLUMN, join_dimensions
from duebook.operators.numbering import add_row_numbers
from duebook.operators.picks import first_per_key
from duebook.warehouse import star
from duebook.warehouse.integrity import Key

FACT_TABLE = "fact_premium_payments"

KEYS = (
    Key("dim_customer", ["customer_key"], {FACT_TABLE: ["customer_key"]}),
    Key("dim_customer", ["customer_id"]),
    Key("dim_policy", ["policy_key"], {FACT_TABLE: ["policy_key"]}),
    Key("dim_policy", ["policy_id"]),
    Key("dim_location", ["location_key"], {FACT_TABLE: ["location_key"]}),
    Key("dim_location", ADDRESS_COLUMNS),
    Key("dim_date", ["date_id"], {FACT_TABLE: ["due_date_key", "payment_date_key"]}),
)

# The region is denormalized onto the fact table so that applying the fee rules needs no shuffle.
_PAYMENT_MEASURES = (
    "region AS billing_region",
    f"{date_key('next_premium_dt')} AS due_date_key",
    f"{date_key('actual_premium_paid_dt')} AS payment_date_key",
    *AMOUNT_COLUMNS,
    f"{late_days()} AS late_days",
)

# Struct equality is null-safe for each field, unlike equality on plain join keys.
_LOCATION = f"{struct_of(ADDRESS_COLUMNS)} AS location"

_FACT_COUNT_AGGS = {FACT_COUNT_COLUMN: "count(*)"}


def _add_surrogate_key(df: DataFrame, key_column: str) -> DataFrame:
    numbered_df = add_row_numbers(df, ["record_id"], key_column)
    return numbered_df.selectExpr(key_column, f"* EXCEPT ({key_column}, record_id)")


def _get_first_versions(
    records: DataFrame, natural_key: str, columns: Sequence[str]
) -> DataFrame:
    non_null_df = records.filter(f"{natural_key} IS NOT NULL")
    return first_per_key(
        non_null_df,
        [natural_key],
        "record_id",
        ["record_id", *columns],
        **_FACT_COUNT_AGGS,
    )


def dim_customer(records: DataFrame) -> DataFrame:
    """Return one row per customer id, from its first record."""
    return _add_surrogate_key(
        _get_first_versions(records, "customer_id", PERSON_COLUMNS), "customer_key"
    )


def dim_policy(records: DataFrame) -> DataFrame:
    """Return one row per policy id, from its first record."""
    return _add_surrogate_key(
        _get_first_versions(records, "policy_id", POLICY_COLUMNS), "policy_key"
    )


def dim_location(records: DataFrame) -> DataFrame:
    """Return one row per combination of the address columns; null and '' are distinct."""
    locations_df = records.groupBy(*ADDRESS_COLUMNS).agg(
        *aliased_columns(record_id="min(record_id)", **_FACT_COUNT_AGGS)
    )
    return _add_surrogate_key(locations_df, "location_key")


def dim_date(records: DataFrame) -> DataFrame:
    """Return one row per date on which a premium was due or paid."""
    return star.dim_date(records, ["next_premium_dt", "actual_premium_paid_dt"])


def select_payment_measures(records: DataFrame) -> DataFrame:
    """Select the fact columns that need no dimension lookup; these suffice to compute fees."""
    return records.selectExpr("record_id", *_PAYMENT_MEASURES)


def _get_key_mappings(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Return the surrogate key, natural key and fact count columns of each dimension."""
    return [
        tables["dim_customer"].selectExpr(
            "customer_key", "customer_id", FACT_COUNT_COLUMN
        ),
        tables["dim_policy"].selectExpr("policy_key", "policy_id", FACT_COUNT_COLUMN),
        tables["dim_location"].selectExpr("location_key", _LOCATION, FACT_COUNT_COLUMN),
    ]


def fact_premium_payments(
    records: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per record, with surrogate keys and the ``select_payment_measures`` columns."""
    dims_by_natural_key = {
        mapping_df.columns[1]: mapping_df
        for mapping_df in _get_key_mappings(dimensions)
    }
    return join_dimensions(
        records.selectExpr("*", _LOCATION), dims_by_natural_key, ["record_id"]
    ).selectExpr(
        "record_id", "customer_key", "policy_key", "location_key", *_PAYMENT_MEASURES
    )


def with_natural_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to its dimensions to recover the natural keys (ids and address)."""
    dims_by_surrogate_key = {
        mapping_df.columns[0]: mapping_df for mapping_df in _get_key_mappings(tables)
    }
    return join_dimensions(
        tables[FACT_TABLE], dims_by_surrogate_key, ["record_id"]
    ).selectExpr(
        "record_id",
        *dims_by_surrogate_key,
        "payment_date_key",
        *AMOUNT_COLUMNS,
        "late_days",
        "customer_id",
        "policy_id",
        "location.*",
    )

"""Entities derived from master records: installments, holdings, customers and products.

Feeds contain duplicates and corrections, so an entity can appear in many records. Each function
selects one record per entity. ``columns`` are SQL expressions over that record; pass only the
required ones to minimize the data scanned and shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.functions.codes import reportable_region
from duebook.functions.sql import aliased_columns, struct_of
from duebook.layout import CANONICAL_COLUMNS, HOLDING_KEY, INSTALLMENT_KEY
from duebook.operators.picks import first_per_key, last_per_key

# Order by feed day first so late-arriving records for older days never supersede newer ones.
RECENCY_ORDER = ("feed_day", "record_id")

# Content hash that matches exactly when records are equal in all canonical columns.
CONTENT_DIGEST = (
    f"unhex(sha2(to_json({struct_of(CANONICAL_COLUMNS)}), 256)) AS content_digest"
)

# Window over each holding's installments, ordered by due date.
DUE_DATE_WINDOW = "OVER (PARTITION BY customer_id, policy_id ORDER BY next_premium_dt)"


def installments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the last payment record for each installment, or its last record if unpaid."""
    order_by = ["actual_premium_paid_dt IS NOT NULL", "record_id"]
    return last_per_key(
        df.dropna(subset=INSTALLMENT_KEY), INSTALLMENT_KEY, order_by, columns
    )


def holdings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest record for each customer and policy."""
    return last_per_key(
        df.dropna(subset=HOLDING_KEY), HOLDING_KEY, RECENCY_ORDER, columns
    )


def get_first_customer_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first record loaded for each non-null customer id."""
    non_null_df = df.filter("customer_id IS NOT NULL")
    return first_per_key(non_null_df, ["customer_id"], "record_id", columns)


def get_products(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first record loaded for each policy id, including the null id."""
    return first_per_key(df, ["policy_id"], "record_id", columns)


def get_home_regions(df: DataFrame) -> DataFrame:
    """Return each customer's reporting ``region``, or null if they are excluded from reports."""
    return get_first_customer_records(df, [f"{reportable_region()} AS region"])


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate on the canonical columns, adding the occurrence count and feed day range."""
    occurrence_stats = {
        "copies": "count(*)",
        "first_feed_day": "min(feed_day)",
        "last_feed_day": "max(feed_day)",
    }
    return (
        df.groupBy(*CANONICAL_COLUMNS)
        .agg(*aliased_columns(record_id="min(record_id)", **occurrence_stats))
        .selectExpr("record_id", *CANONICAL_COLUMNS, *occurrence_stats)
    )

"""Validation of standardized records before the warehouse load, and report coverage checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.functions.amounts import total
from duebook.functions.codes import has_full_address, is_valid_policy_type
from duebook.functions.dates import days_delay
from duebook.functions.sql import matching_labels, literal, aliased_columns
from duebook.functions.text import is_filled
from duebook.layout import CUSTOMER_COLUMNS, POLICY_COLUMNS
from duebook.operators.joins import salted_join
from duebook.operators.medians import compute_lower_medians
from duebook.records import get_first_customer_records

# Predicates that mark a record as invalid. A comparison with null is not a violation.
RULES = {
    "born_after_start": "dob > policy_start_dt",
    "ends_before_start": "policy_end_dt < policy_start_dt",
    "due_outside_cover": "next_premium_dt < policy_start_dt OR next_premium_dt > policy_end_dt",
    "premium_not_positive": "premium_amt <= 0",
    "premium_above_cover": "premium_amt > total_policy_amt",
    "junk_policy_type": f"NOT {is_valid_policy_type()}",
}


def rule_violations(df: DataFrame) -> DataFrame:
    """Return one row per record and violated rule in ``RULES``."""
    return df.filter(" OR ".join(RULES.values())).selectExpr(
        "record_id", f"explode({matching_labels(RULES)}) AS rule", "source_file"
    )


def find_key_conflicts(df: DataFrame) -> DataFrame:
    """Return the customer and policy ids whose records have conflicting attributes."""
    customer_conflicts_df = _find_dimension_conflicts(
        df, "customer", "customer_id", CUSTOMER_COLUMNS
    )
    return customer_conflicts_df.union(
        _find_dimension_conflicts(df, "policy", "policy_id", POLICY_COLUMNS)
    )


def _find_dimension_conflicts(
    df: DataFrame, dimension: str, key: str, columns: Sequence[str]
) -> DataFrame:
    conflict_exprs = {
        name: f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in columns
    }
    measures = aliased_columns(
        versions="count(*)",
        row_count="sum(copies)",
        differing_columns=matching_labels(conflict_exprs),
    )
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key, *columns)
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy(*aliased_columns(dimension=literal(dimension), key_value=key))
        .agg(*measures)
        .filter("versions > 1")
    )


def find_premium_outliers(
    df: DataFrame, factor: int = 20, min_rows: int = 20
) -> DataFrame:
    """Flag premiums more than ``factor`` times above or below their product's median.

    Considers only positive premiums, and only products with at least ``min_rows`` of them.
    """
    premiums_df = df.filter("policy_id IS NOT NULL AND premium_amt > 0")
    medians_df = compute_lower_medians(premiums_df, "policy_id", "premium_amt").filter(
        f"row_count >= {min_rows}"
    )
    return (
        salted_join(premiums_df, medians_df, ["policy_id"], ["record_id"], how="inner")
        .filter(f"premium_amt > {factor} * median OR {factor} * premium_amt < median")
        .selectExpr(
            "record_id",
            "policy_id",
            "premium_amt",
            "median AS median_premium",
            "IF(premium_amt > median, 'high', 'low') AS side",
        )
    )


def compute_report_coverage(df: DataFrame) -> DataFrame:
    """Summarize records included in or excluded from regional reports, with exclusion reasons."""
    outcome = f"""CASE
        WHEN NOT {has_full_address()} THEN 'incomplete_address'
        WHEN NOT {is_filled("region")} THEN 'blank_region'
        ELSE 'reported' END"""
    measures = aliased_columns(
        row_count="sum(records)",
        customers="count(customer_id)",
        premium=total("premium"),
    )
    return (
        df.groupBy("customer_id", "feed_region")
        .agg(*aliased_columns(records="count(*)", premium="sum(premium_amt)"))
        .join(
            get_first_customer_records(df, [f"{outcome} AS outcome"]),
            "customer_id",
            "left",
        )
        .groupBy(
            "feed_region", *aliased_columns(outcome="coalesce(outcome, 'no_customer')")
        )
        .agg(*measures)
    )


def sample_late_payments(
    df: DataFrame, per_stratum: int = 50, seed: int = 42
) -> DataFrame:
    """Draw a random sample of late payments, stratified by region and due year.

    Records are ranked by a hash of their id and the seed, so the sample is independent of input
    partitioning. Each task keeps only its lowest hashes per stratum before the shuffle.
    """
    stratum_key = ["feed_region", "due_year"]
    late_df = df.selectExpr(
        "record_id",
        "feed_region",
        "year(next_premium_dt) AS due_year",
        f"{days_delay()} AS days_delay",
        "premium_amt",
    ).filter("days_delay > 0")
    window = f"PARTITION BY {', '.join(stratum_key)} ORDER BY xxhash64({seed:d}, record_id), record_id"
    return (
        late_df.selectExpr("*", f"row_number() OVER ({window}) AS draw")
        .filter(f"draw <= {per_stratum}")
        .join(
            late_df.groupBy(stratum_key).agg(*aliased_columns(stratum_rows="count(*)")),
            stratum_key,
        )
        .selectExpr(*late_df.columns, "stratum_rows")
    )

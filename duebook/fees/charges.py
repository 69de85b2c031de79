"""Report on the fees charged in a warehouse with late fees applied."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from duebook.functions.amounts import total
from duebook.functions.sql import aliased_columns
from duebook.operators.joins import FACT_COUNT_COLUMN, join_dimensions
from duebook.warehouse.surrogate import FACT_TABLE


def fees_charged(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate late payments and their fees by region, segment, policy type and year paid.

    The region comes from the payment's location. Null keys form their own group, and
    ``uncovered_payments`` counts the payments that match no rule.
    """
    dimensions = {
        "customer_key": tables["dim_customer"].select(
            "customer_key", "customer_segment", FACT_COUNT_COLUMN
        ),
        "policy_key": tables["dim_policy"].select(
            "policy_key", "policy_type", FACT_COUNT_COLUMN
        ),
        "location_key": tables["dim_location"].select(
            "location_key", "region", FACT_COUNT_COLUMN
        ),
    }
    measures = aliased_columns(
        late_payments="count(*)",
        uncovered_payments="count_if(rule_id IS NULL)",
        customers="count(DISTINCT customer_key)",
        flat_fees=total("flat_fee"),
        percentage_fees=total("percentage_fee"),
        late_fees=total("late_fee_amount"),
        amount_payable=total("premium_amt + late_fee_amount"),
    )
    paid_year = aliased_columns(paid_year="int(payment_date_key DIV 10000)")
    return (
        join_dimensions(
            tables[FACT_TABLE].filter("late_days > 0"), dimensions, ["record_id"]
        )
        .groupBy("region", "customer_segment", "policy_type", *paid_year)
        .agg(*measures)
    )

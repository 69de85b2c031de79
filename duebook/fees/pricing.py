"""Late fee calculation using the fee rules or the monthly formula."""

from decimal import Decimal

from pyspark.sql import DataFrame

from duebook.fees.rule_book import RuleBook
from duebook.functions import fees
from duebook.functions.amounts import round_to_cents, total
from duebook.functions.dates import days_delay, month_from_key, months_late
from duebook.functions.sql import aliased_columns


def apply_fee_rules(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the highest-precedence matching rule and its fees to each ``fact_premium_payments`` row.

    Existing fee columns are overwritten, and all other columns are preserved.
    """
    fee_exprs = {
        "rule_id": "rule.rule_id",
        "flat_fee": fees.flat_fee("rule"),
        "percentage_fee": fees.percentage_fee("rule", "premium_amt"),
        "late_fee_amount": fees.rule_fee("rule", "premium_amt"),
    }
    base_df = facts.drop(*fee_exprs)
    matched_df = RuleBook(rules).match(
        base_df, ["record_id"], "billing_region", month_from_key("due_date_key")
    )
    return matched_df.select(*base_df.columns, *aliased_columns(**fee_exprs))


def compute_monthly_fees(
    records: DataFrame, rate: Decimal = fees.MONTHLY_RATE
) -> DataFrame:
    """Compute each record's uncapped fee as ``rate`` times its premium per full month late."""
    return (
        records.selectExpr(
            "record_id", "premium_amt", f"{months_late()} AS months_late"
        )
        .selectExpr("*", f"{fees.monthly_fee_rate('months_late', rate)} AS rate")
        .selectExpr("*", f"{round_to_cents('premium_amt * rate')} AS late_fee")
        .selectExpr(
            "record_id",
            "months_late",
            "CAST(rate AS DECIMAL(9,4)) AS fee_rate",
            "late_fee",
            f"{round_to_cents('premium_amt + late_fee')} AS amount_payable",
        )
    )


def filter_late_records(records: DataFrame) -> DataFrame:
    """Return the records that were paid after their due date, with ``late_days``."""
    return records.selectExpr("*", f"{days_delay()} AS late_days").filter(
        "late_days > 0"
    )


def summarize_rule_usage(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the late records that each rule matches and those it is applied to.

    A rule is ``active`` if it is applied, ``shadowed`` if it matches but never takes precedence, or
    ``unused``. An extra ``uncovered`` row with a null rule id counts records that match no rule.
    """
    payment_counts_df = (
        filter_late_records(records)
        .groupBy(
            "region", "late_days", *aliased_columns(due_month="month(next_premium_dt)")
        )
        .agg(*aliased_columns(payments="count(*)"))
    )
    applied_count_expr = "IF(rule_id <=> rule.rule_id, payments, 0)"
    matches_df = (
        RuleBook(rules)
        .match(payment_counts_df, ["late_days"], due_month="due_month")
        .selectExpr(
            "payments", "rule", "explode_outer(matching_rules.rule_id) AS rule_id"
        )
        .selectExpr("rule_id", "payments AS matched", f"{applied_count_expr} AS won")
    )
    null_rule_df = records.sparkSession.sql("SELECT NULL")
    zero_counts_df = (
        rules.select("rule_id").union(null_rule_df).selectExpr("rule_id", "0", "0")
    )
    status_expr = """CASE
        WHEN rule_id IS NULL THEN 'uncovered'
        WHEN sum(matched) = 0 THEN 'unused'
        WHEN sum(won) = 0 THEN 'shadowed'
        ELSE 'active' END"""
    return (
        matches_df.union(zero_counts_df)
        .groupBy("rule_id")
        .agg(
            *aliased_columns(
                status=status_expr, matched_rows="sum(matched)", won_rows="sum(won)"
            )
        )
    )


def compare_methods(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Compare each fee method's total for the same late payments, by region and due year.

    Each fee is rounded to cents before summing, as it would be on an invoice.
    """
    late_df = filter_late_records(records).filter("premium_amt IS NOT NULL")
    measures = aliased_columns(
        late_rows="count(*)",
        prorated_fees=total(
            round_to_cents(fees.STANDARD_FEE.of_payment("premium_amt", "late_days"))
        ),
        monthly_fees=total(
            round_to_cents(f"premium_amt * {fees.monthly_fee_rate(months_late())}")
        ),
        rule_fees=total(fees.rule_fee("rule", "premium_amt")),
    )
    return (
        RuleBook(rules)
        .match(late_df, ["record_id"])
        .groupBy("feed_region", *aliased_columns(due_year="year(next_premium_dt)"))
        .agg(*measures)
    )

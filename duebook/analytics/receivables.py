"""Receivables analytics: premiums due, collected and outstanding."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.functions.amounts import total
from duebook.functions.dates import days_delay, month_start
from duebook.functions.fees import STANDARD_FEE, ProratedFee
from duebook.functions.sql import literal, aliased_columns, stack_rows
from duebook.layout import HOLDING_KEY
from duebook.records import installments

_PAYMENT_COLUMNS = ("feed_region", "premium_amt", "actual_premium_paid_dt")

_AGING_BUCKET_EXPR = """CASE
    WHEN age <= 30 THEN '1-30'
    WHEN age <= 60 THEN '31-60'
    WHEN age <= 90 THEN '61-90'
    WHEN age <= 180 THEN '91-180'
    ELSE '181+' END"""


def aggregate_monthly_collections(records: DataFrame) -> DataFrame:
    """Sum premiums due and collected per region and month, with a running outstanding balance."""
    ledger_entries = [
        f"{month_start('next_premium_dt')}, premium_amt, NULL",
        f"{month_start('actual_premium_paid_dt')}, NULL, premium_amt",
    ]
    measures = aliased_columns(
        amount_due=total("coalesce(due, 0)"),
        amount_collected=total("coalesce(collected, 0)"),
    )
    cumulative_window = "OVER (PARTITION BY feed_region ORDER BY month_start)"
    return (
        installments(records, _PAYMENT_COLUMNS)
        .filter("premium_amt IS NOT NULL")
        .selectExpr(
            "feed_region",
            f"{stack_rows(ledger_entries)} AS (month_start, due, collected)",
        )
        .filter("month_start IS NOT NULL")
        .groupBy("feed_region", "month_start")
        .agg(*measures)
        .selectExpr(
            "*",
            f"sum(amount_due - amount_collected) {cumulative_window} AS open_balance",
        )
    )


def compute_collection_curve(
    records: DataFrame,
    as_of: datetime.date,
    horizons: Sequence[int] = (0, 30, 60, 90, 180),
) -> DataFrame:
    """Compute cumulative collections by region and due month at each horizon, in days past due.

    A month is included for a horizon only if all its due dates had reached that horizon by
    ``as_of``, so incomplete data does not understate the collection rate of recent months.
    """
    collected_exprs = {
        f"within_{days:d}": total(f"IF({days_delay()} <= {days:d}, premium_amt, 0)")
        for days in horizons
    }
    unpivot_expr = stack_rows([f"{days:d}, within_{days:d}" for days in horizons])
    return (
        installments(records, _PAYMENT_COLUMNS)
        .filter("premium_amt > 0")
        .groupBy(
            "feed_region", *aliased_columns(due_month=month_start("next_premium_dt"))
        )
        .agg(*aliased_columns(amount_due=total("premium_amt"), **collected_exprs))
        .selectExpr("*", f"{unpivot_expr} AS (days_after_due, amount_collected)")
        .filter(f"date_add(last_day(due_month), days_after_due) <= {literal(as_of)}")
        .selectExpr(
            "feed_region",
            "due_month",
            "days_after_due",
            "amount_due",
            "amount_collected",
            "double(amount_collected) / amount_due AS collected_share",
        )
    )


def _get_installment_status(records: DataFrame, as_of: datetime.date) -> DataFrame:
    """Return installments with their ``age`` in days past due and ``is_open`` flag on ``as_of``."""
    as_of_expr = literal(as_of)
    return installments(records, _PAYMENT_COLUMNS).selectExpr(
        "*",
        f"datediff({as_of_expr}, next_premium_dt) AS age",
        f"coalesce(actual_premium_paid_dt > {as_of_expr}, true) AS is_open",
    )


def compute_overdue_aging(
    records: DataFrame, as_of: datetime.date, fee: ProratedFee = STANDARD_FEE
) -> DataFrame:
    """Aggregate installments overdue on ``as_of`` by region and aging bucket, with accrued fees."""
    measures = aliased_columns(
        installments="count(*)",
        customers="count(DISTINCT customer_id)",
        amount=total("premium_amt"),
        accrued_fees=fee.estimate("sum(premium_amt * age)"),
    )
    due_df = records.filter(f"next_premium_dt < {literal(as_of)}")
    overdue_df = _get_installment_status(due_df, as_of).filter("is_open")
    return overdue_df.groupBy(
        "feed_region", *aliased_columns(bucket=_AGING_BUCKET_EXPR)
    ).agg(*measures)


def find_lapsed_holdings(
    records: DataFrame, as_of: datetime.date, grace_days: int = 60
) -> DataFrame:
    """Return the holdings that had lapsed by ``as_of``, with their arrears.

    A holding has lapsed if an installment has been outstanding for more than ``grace_days`` and no
    later installment was paid, even in advance. An unpaid installment followed by a paid one is
    overdue but does not count as a lapse.
    """
    last_paid_due_expr = "max(IF(is_open, NULL, next_premium_dt)) OVER (PARTITION BY customer_id, policy_id)"
    measures = aliased_columns(
        first_unpaid_due="min(next_premium_dt)",
        days_overdue="max(age)",
        unpaid_installments="count(*)",
        arrears=total("premium_amt"),
    )
    return (
        _get_installment_status(records, as_of)
        .selectExpr("*", f"{last_paid_due_expr} AS last_paid_due")
        .filter(
            "age > 0 AND (last_paid_due IS NULL OR next_premium_dt > last_paid_due)"
        )
        .groupBy(*HOLDING_KEY, "last_paid_due")
        .agg(*measures)
        .filter(f"days_overdue > {grace_days:d}")
    )

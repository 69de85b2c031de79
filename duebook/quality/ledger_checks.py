"""Consistency checks on each holding's installment history.

Records are deduplicated per due date or feed day before any window function, so the date range
bounds the size of each window partition.
"""

from pyspark.sql import DataFrame

from duebook.functions.amounts import round_to_cents
from duebook.functions.codes import term_months
from duebook.functions.dates import calendar_month_diff
from duebook.layout import HOLDING_KEY, INSTALLMENT_KEY
from duebook.operators.picks import last_per_key
from duebook.records import DUE_DATE_WINDOW, installments


def _with_previous_installment(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each installment with the holding's ``previous`` installment and ``terms_apart``."""
    months_apart = calendar_month_diff("previous.next_premium_dt", "next_premium_dt")
    return (
        installments(df, [*columns, f"{term_months('policy_term')} AS term_months"])
        .selectExpr("*", f"lag(struct(*)) {DUE_DATE_WINDOW} AS previous")
        .selectExpr("*", f"{months_apart} / previous.term_months AS terms_apart")
    )


def find_installment_gaps(df: DataFrame) -> DataFrame:
    """Find gaps where installments expected from a holding's term are missing from all feeds.

    The missing premium is estimated from the installment before the gap.
    """
    return (
        _with_previous_installment(df, ["premium_amt"])
        .filter("terms_apart >= 2")
        .selectExpr("*", "int(terms_apart) - 1 AS missing_installments")
        .selectExpr(
            *HOLDING_KEY,
            "previous.next_premium_dt AS after_due",
            "next_premium_dt AS before_due",
            "missing_installments",
            f"{round_to_cents('missing_installments * previous.premium_amt')} AS missing_premium",
        )
    )


def find_running_total_mismatches(df: DataFrame) -> DataFrame:
    """Find payments that did not increase the paid-to-date total by exactly their premium.

    Only payments one term apart are compared, so a missing feed does not cause a false positive.
    """
    paid_df = df.filter("actual_premium_paid_dt IS NOT NULL")
    expected_total = "previous.premium_amt_paid_tilldate + premium_amt"
    return (
        _with_previous_installment(
            paid_df, ["record_id", "premium_amt", "premium_amt_paid_tilldate"]
        )
        .filter(f"terms_apart = 1 AND premium_amt_paid_tilldate != {expected_total}")
        .selectExpr(
            "record_id",
            *INSTALLMENT_KEY,
            f"{round_to_cents(expected_total)} AS expected_total",
            "premium_amt_paid_tilldate AS reported_total",
        )
    )


def find_premium_corrections(df: DataFrame) -> DataFrame:
    """Return one row for each change that a later feed made to an installment's amount.

    Feeds are ordered by feed day, nulls first, regardless of arrival time. Within a day, the
    record with the highest ``record_id`` is used.
    """
    non_null_df = df.dropna(subset=[*INSTALLMENT_KEY, "premium_amt"])
    window = f"OVER (PARTITION BY {', '.join(INSTALLMENT_KEY)} ORDER BY feed_day NULLS FIRST)"
    old_amount = f"lag(new_amount) {window} AS old_amount"
    value_columns = ["record_id", "premium_amt AS new_amount"]
    return (
        last_per_key(
            non_null_df, [*INSTALLMENT_KEY, "feed_day"], "record_id", value_columns
        )
        .selectExpr("* EXCEPT (new_amount)", old_amount, "new_amount")
        .filter("old_amount != new_amount")
        .selectExpr("*", f"{round_to_cents('new_amount - old_amount')} AS correction")
    )

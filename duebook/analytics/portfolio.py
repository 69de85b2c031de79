"""Policy portfolio analytics: coverage, premium totals and upcoming due dates."""

import datetime

from pyspark.sql import DataFrame

from duebook.functions.amounts import total
from duebook.functions.codes import is_valid_policy_type, term_months
from duebook.functions.dates import month_start, calendar_month_diff, within_months
from duebook.functions.sql import literal, aliased_columns
from duebook.functions.text import is_filled
from duebook.operators.picks import last_per_key
from duebook.records import holdings, installments


def aggregate_premiums_by_segment(records: DataFrame) -> DataFrame:
    """Aggregate installments by due month and the customer's last known segment on the due date.

    This is an as-of join without a range condition: each customer's due dates and reported segments
    are unioned and ordered by date, and the segment is forward-filled.
    """
    segment_key = ["customer_id", "batch_date"]
    segments_df = last_per_key(
        records.dropna(subset=[*segment_key, "customer_segment"]),
        segment_key,
        "record_id",
        ["customer_segment"],
    ).withColumnRenamed("batch_date", "day")
    premiums_due_df = (
        installments(records, ["premium_amt"])
        .groupBy("customer_id", *aliased_columns(day="next_premium_dt"))
        .agg(*aliased_columns(due="count(*)", premium="sum(premium_amt)"))
    )
    forward_fill_expr = """last(customer_segment, true) OVER (
        PARTITION BY customer_id ORDER BY day, due NULLS FIRST ROWS UNBOUNDED PRECEDING)"""
    return (
        segments_df.unionByName(premiums_due_df, allowMissingColumns=True)
        .selectExpr("*", f"{forward_fill_expr} AS segment")
        .filter("due IS NOT NULL")
        .groupBy(*aliased_columns(due_month=month_start("day")), "segment")
        .agg(*aliased_columns(installments="sum(due)", premium=total("premium")))
    )


def roll_up_premiums(records: DataFrame) -> DataFrame:
    """Aggregate records by region, policy type and due year, with subtotals.

    ``level`` is the number of grouping columns for a row, so 0 is the grand total. Blank regions
    and invalid policy types are treated as null. Records are pre-aggregated per customer, so the
    rollup expands those aggregates rather than the raw records.
    """
    group_exprs = {
        "region": f"IF({is_filled('region')}, region, NULL)",
        "policy_type": f"IF({is_valid_policy_type()}, policy_type, NULL)",
        "due_year": "year(next_premium_dt)",
    }
    measures = aliased_columns(
        level=f"{len(group_exprs)} - bit_count(grouping_id())",
        row_count="sum(records)",
        customers="count(DISTINCT customer_id)",
        total_premium=total("premium"),
        total_policy_amount=total("cover"),
    )
    rollup_df = (
        records.groupBy(*aliased_columns(**group_exprs), "customer_id")
        .agg(
            *aliased_columns(
                records="count(*)",
                premium="sum(premium_amt)",
                cover="sum(total_policy_amt)",
            )
        )
        .rollup(*group_exprs)
        .agg(*measures)
        .selectExpr("level", "* EXCEPT (level)")
    )
    empty_input_total_df = records.selectExpr(
        "0 AS level", "count(*) AS row_count", "0 AS customers"
    ).filter("row_count = 0")
    return rollup_df.unionByName(empty_input_total_df, allowMissingColumns=True)


def schedule_premiums(
    records: DataFrame, as_of: datetime.date, months: int = 12
) -> DataFrame:
    """List each holding's due dates for ``months`` months from ``as_of``, until its coverage ends.

    Each date is an offset from the last known due date, so a 31st does not drift after a short
    month. Only terms that can fall in the period are exploded, however old that due date is.
    """
    as_of_expr = literal(as_of)
    months_to_start = calendar_month_diff("next_premium_dt", as_of_expr)
    first_term = f"greatest({months_to_start} DIV step, 1)"
    last_term = f"greatest(({months_to_start} + {months}) DIV step, 1)"
    holding_cols = [
        "premium_amt",
        "next_premium_dt",
        f"{term_months('policy_term')} AS step",
        "least(policy_end_dt, effective_end_dt) AS cover_end",
    ]
    return (
        holdings(records, holding_cols)
        .selectExpr("*", f"explode(sequence({first_term}, {last_term})) AS terms")
        .selectExpr("*", "add_months(next_premium_dt, terms * step) AS due_date")
        .filter(within_months("due_date", as_of_expr, months))
        .filter("cover_end IS NULL OR due_date <= cover_end")
        .selectExpr("customer_id", "policy_id", "due_date", "premium_amt")
    )


def compute_monthly_coverage(records: DataFrame) -> DataFrame:
    """Compute the number of holdings in force and their sum insured by region and month.

    Each holding emits a start and an end event, and cumulative sums of the events give the totals
    in force. The cost is therefore independent of policy duration.
    """
    events_expr = f"stack(2, {month_start('policy_start_dt')}, 1, {month_start('policy_end_dt')}, -1)"
    measures = aliased_columns(
        started="count_if(sign > 0)",
        ended="count_if(sign < 0)",
        change=total("sign * coalesce(total_policy_amt, 0)"),
    )
    cumulative_window = "OVER (PARTITION BY feed_region ORDER BY month_start)"
    return (
        holdings(
            records,
            ["feed_region", "policy_start_dt", "policy_end_dt", "total_policy_amt"],
        )
        .filter("policy_end_dt >= policy_start_dt")
        .selectExpr("*", f"{events_expr} AS (month_start, sign)")
        .groupBy("feed_region", "month_start")
        .agg(*measures)
        .selectExpr(
            "* EXCEPT (change)",
            f"sum(started - ended) {cumulative_window} AS in_force",
            f"sum(change) {cumulative_window} AS sum_insured",
        )
    )

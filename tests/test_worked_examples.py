"""Tests that compare query output on small synthetic datasets with hand-calculated results.

Unless overridden, each record is customer 1's unpaid premium of 100 on policy P, due on
1 January 2024, from day 1 of the East region's feed.
"""

from datetime import date
from decimal import Decimal

import pytest

from duebook.catalog import get_all_queries
from tests.support.awkward import write_tables
from tests.support.rows import record_dicts, collect_sorted_tuples


def due(due_date, paid_date=None, **overrides):
    return {
        "next_premium_dt": due_date,
        "actual_premium_paid_dt": paid_date,
        **overrides,
    }


def on_day(feed_day, **overrides):
    return {"feed_day": feed_day, **overrides}


JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))
SECOND_CUSTOMER = {"customer_id": "2"}

FEED_CELLS = [
    {
        "cust_id": "1",
        "policy_id": "P",
        "country": "U.S.A.",
        "dob": "2/30/2024",
        "customer_first_name": "Ann",
        "customer_middle_name": "Marie",
        "customer_last_name_1": " Lee",
    },
    {
        "customer_id": "2",
        "country": " usa",
        "premium_amt": "(120)",
        "customer_name": "Bo Ray",
    },
    {
        "policy_id": "None",
        "country": "United Kingdom",
        "dob": " nan",
        "premium_amt": "$1,200",
    },
]

# Input tables shared by all test cases. Streaming cases also use their own records as the
# incoming records. The second incoming record is duplicated.
OTHER_TABLES = {
    "incoming_records": record_dicts(
        [due(JAN, JAN), *[SECOND_CUSTOMER | {"region": "West", "record_id": 2}] * 2]
    ),
    "late_fee_rules": [
        {
            "rule_id": 1,
            "min_days": 30,
            "flat_fee": "10",
            "pct_fee": "0.02",
            "priority": 1,
        },
        {"rule_id": 2, "min_days": 60, "flat_fee": "99"},
        {"rule_id": 3, "region": "West", "priority": 0},
    ],
    "combined_feed": [
        {"row_id": row_id, "source_file": "day1.csv", **cells}
        for row_id, cells in enumerate(FEED_CELLS, 1)
    ],
}


def test_profile_feed_columns_computes_column_stats(spark, tmp_path):
    write_tables(tmp_path, OTHER_TABLES)

    profile_df = get_all_queries()["profile_feed_columns"](spark, str(tmp_path))

    assert ("country", 0, 3, 1, 3, 14, "U.S.A.", 1) in collect_sorted_tuples(profile_df)

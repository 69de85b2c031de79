"""Test fee rule loading and late fee calculation."""

import re
from decimal import Decimal

import pytest
from duebook.fees import pricing
from duebook.layout import FEE_RULE_TYPES
from duebook.plans.queries import load_fee_rules
from duebook.sources.tables import Table
from tests.support import plain_rules as plain
from tests.support.rows import (
    assert_same_rows,
    read_rows,
    records,
    collect_sorted_tuples,
)

SHEET_HEADER = ",".join(FEE_RULE_TYPES) + "\n"


def reference_parse_cell(column, text):
    """Parse a non-empty sheet cell to its column's type, or return None if it is invalid."""
    if column == "region":
        return plain.to_title_case(text)
    if not column.endswith("_fee"):
        limit = 2**63 if column == "rule_id" else 2**31
        return int(text) if re.fullmatch("[0-9]+", text) and int(text) < limit else None
    numeric_text = (
        re.sub("[,$]", "", text) if column == "flat_fee" else text.removesuffix("%")
    )
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", numeric_text):
        return None
    if column == "flat_fee":
        return plain.round_half_up(Decimal(numeric_text), 2, 18)
    return plain.round_half_up(
        Decimal(numeric_text) / (100 if text.endswith("%") else 1), 4, 9
    )


def reference_parse_rule(cells):
    """Parse a sheet row's non-empty cells into a fee rule, or return None if it is invalid."""
    rule = {name: reference_parse_cell(name, text) for name, text in cells.items()}
    is_valid = (
        None not in rule.values()
        and "rule_id" in rule
        and 1 <= rule.get("due_month", 1) <= 12
        and rule.get("min_days", 0) <= rule.get("max_days", 2**31)
        and rule.get("pct_fee", 0) <= 1
        and ("flat_fee" in rule or "pct_fee" in rule)
    )
    return rule if is_valid else None


def test_load_fee_rules(spark, data_dir):
    expected, seen_rule_ids = [], set()
    for row in sorted(
        read_rows(data_dir, "fee_rule_sheet"), key=lambda row: -row["sheet_row"]
    ):
        non_empty_cells = {
            name: row[name].strip()
            for name in FEE_RULE_TYPES
            if (row[name] or "").strip()
        }
        if not non_empty_cells:
            continue
        rule = reference_parse_rule(non_empty_cells) or {}
        status = "invalid"
        if rule:
            status = "superseded" if rule["rule_id"] in seen_rule_ids else "loaded"
            seen_rule_ids.add(rule["rule_id"])
        base_row = {
            "sheet_row": row["sheet_row"],
            "status": status,
            **dict.fromkeys(FEE_RULE_TYPES),
        }
        expected.append(base_row | rule)

    assert_same_rows(load_fee_rules(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("premium", "due", "paid", "months", "fee"),
    [
        ("60000", "2012-03-30", "2012-09-24", 5, "1500"),
        ("5000", "2013-07-01", "2014-01-01", 6, "150"),
        ("5000", "2024-01-31", "2024-02-29", 0, "0"),
        ("-1", "2024-01-01", "2024-02-01", 1, "-0.01"),
    ],
)
def test_monthly_fees_match_expected_values(spark, premium, due, paid, months, fee):
    payment = {
        "premium_amt": premium,
        "next_premium_dt": due,
        "actual_premium_paid_dt": paid,
    }

    fees_df = pricing.compute_monthly_fees(records(spark, payment))

    assert collect_sorted_tuples(
        fees_df, "months_late", "late_fee", "amount_payable"
    ) == [(months, Decimal(fee), Decimal(premium) + Decimal(fee))]

"""Tests for star schema loading, key validation and publishing."""

import datetime
import uuid
from decimal import Decimal

import pytest
from duebook.warehouse.reports import MasterReports
from tests.support.rows import (
    collect_dicts,
    records,
)


def test_policies_ending_soon_are_sorted_within_half_open_one_year_window(spark):
    end_dates = ["2026-01-01", "2025-12-31", "2025-01-01", "2024-12-31"]
    policies = (
        {"policy_end_dt": end_date, "policy_id": policy_id}
        for end_date in end_dates
        for policy_id in "BA"
    )
    df = records(spark, *policies)

    report_df = MasterReports(df).policies_ending_soon(datetime.date(2025, 1, 1))

    assert [row["record_id"] for row in collect_dicts(report_df)] == [6, 5, 4, 3]

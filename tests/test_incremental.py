"""Incremental updates must be idempotent, recover from crashes, and avoid broadcasts."""

import re

import pytest
from duebook.incremental.addresses import extend_addresses
from duebook.incremental.current_state import (
    customer_table,
    installment_table,
    update_customers,
    update_installments,
)
from duebook.incremental.regional_premiums import refresh_regional_premiums
from duebook.sources import tables
from duebook.sources.tables import Batch, Table
from tests.support.rows import records, collect_sorted_tuples

JANUARY = {"source_file": "january.csv"}
MARCH = {
    "source_file": "march.csv",
    "received_at": "2024-03-01T00:00Z",
    "next_premium_dt": "2024-03-01",
    "feed_day": 60,
}
RESENT_MARCH = MARCH | {
    "received_at": "2024-04-01T00:00Z",
    "actual_premium_paid_dt": "2024-03-05",
    "city": "Elsewhere",
}


@pytest.mark.parametrize(
    ("update", "open_table"),
    [
        (update_customers, customer_table),
        (update_installments, installment_table),
        (extend_addresses, Table),
    ],
)
def test_update_is_atomic_and_idempotent(
    spark, tmp_path, crash_before_publishing, update, open_table
):
    table_path = f"{tmp_path}/stored"
    table = open_table(spark, table_path)
    batch_df = records(spark, RESENT_MARCH, RESENT_MARCH | {"customer_id": "2"})
    update(records(spark, JANUARY, MARCH), table_path)
    rows_before = collect_sorted_tuples(table.read())

    with crash_before_publishing("stored"):
        update(batch_df, table_path)
    assert collect_sorted_tuples(table.read()) == rows_before

    update(batch_df, table_path)
    rows_after = collect_sorted_tuples(table.read())
    update(batch_df.union(batch_df), table_path)
    assert collect_sorted_tuples(table.read()) == rows_after != rows_before


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LOADS", 3)
    table = Table(spark, str(tmp_path), partition_by="parity")

    for i in range(9):
        batch_df = spark.sql(f"SELECT {i} AS id, {i % 2} AS parity")
        table.append(batch_df, Batch("stream", i))
        assert len(table.paths()) <= 3

    assert collect_sorted_tuples(table.read()) == [(i, i % 2) for i in range(9)]


def test_replayed_batch_is_not_double_counted(spark, tmp_path, crash_before_publishing):
    output_dir = str(tmp_path)
    batch_df = records(
        spark, {"region": "West"}, {"customer_id": "2", "region": "West"}
    )
    refresh_regional_premiums(records(spark, {}), output_dir, Batch("master"))

    with crash_before_publishing("premium_by_region"):
        refresh_regional_premiums(batch_df, output_dir, Batch("daily", 1))
    for _ in range(2):
        report_df = refresh_regional_premiums(batch_df, output_dir, Batch("daily", 1))

    assert collect_sorted_tuples(
        report_df, "region", "total_premium", "added_premium"
    ) == [
        ("East", 200, 100),
        ("West", 100, 100),
    ]

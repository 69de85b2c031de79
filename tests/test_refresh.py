"""Tests that multi-table loads are atomic and match a full rebuild."""

import datetime

import pyarrow.parquet as pq
import pytest

from duebook.catalog import load_sql_queries
from duebook.plans import queries, refresh_jobs
from tests.support.rows import (
    assert_same_rows,
    connect_duckdb,
    records,
    sql_rows,
    collect_sorted_tuples,
)

NEW_YEAR = datetime.date(2025, 1, 1)

FEES_CHARGED_SQL = """
    SELECT r.region, c.customer_segment, p.policy_type,
        year(actual_premium_paid_dt) AS paid_year, count(*) AS late_payments,
        count(*) - count(rule_id) AS uncovered_payments, count(DISTINCT customer_id) AS customers,
        sum(flat_fee) AS flat_fees, sum(percentage_fee) AS percentage_fees,
        sum(late_fee_amount) AS late_fees, sum(premium_amt + late_fee_amount) AS amount_payable
    FROM priced JOIN policy_records r USING (record_id)
    LEFT JOIN (SELECT customer_id, first(customer_segment ORDER BY record_id) AS customer_segment
               FROM policy_records GROUP BY 1) c USING (customer_id)
    LEFT JOIN (SELECT policy_id, first(policy_type ORDER BY record_id) AS policy_type
               FROM policy_records GROUP BY 1) p USING (policy_id)
    WHERE late_days > 0
    GROUP BY 1, 2, 3, 4"""


def test_refresh_reuses_file_lists_and_aggregates(spark, tmp_path, scans):
    expiring = {"policy_end_dt": "2025-06-30"}
    records(spark, expiring, {"source_file": "other.csv"}).write.parquet(
        f"{tmp_path}/master.parquet"
    )
    records(spark, expiring, expiring | {"record_id": 1}).write.parquet(
        f"{tmp_path}/delivery.parquet"
    )
    warehouse_dir = f"{tmp_path}/warehouse"
    refresh_jobs.start_warehouse(spark, f"{tmp_path}/master", warehouse_dir, NEW_YEAR)
    scans.clear()

    tables = refresh_jobs.refresh_warehouse(
        spark, f"{tmp_path}/delivery", warehouse_dir, NEW_YEAR
    )

    assert collect_sorted_tuples(tables["master"], "record_id", "origin") == [
        (2, "master"),
        (3, "incoming"),
    ]
    fact_scans = [scan for scan in scans if "late_fee_est" in scan]
    delivery_scans = [
        scan for scan in scans if "source_file" in scan and "origin" not in scan
    ]
    assert (len(fact_scans), len(delivery_scans)) == (5, 2)


def test_fee_report_aggregates_computed_late_fees(spark, data_dir, tmp_path):
    rules_df = queries.load_fee_rules(spark, data_dir).filter("status = 'loaded'")
    pq.write_table(
        rules_df.drop("sheet_row", "status").toArrow(),
        tmp_path / "late_fee_rules.parquet",
    )
    (tmp_path / "policy_records.parquet").symlink_to(
        f"{data_dir}/policy_records.parquet"
    )
    connection = connect_duckdb(tmp_path)
    connection.execute(
        f"CREATE VIEW priced AS {load_sql_queries()['compute_late_fees']}"
    )

    report_df = queries.fee_sheet_to_report(spark, data_dir)

    assert_same_rows(report_df, sql_rows(connection, FEES_CHARGED_SQL))

"""Tests that streams recover from a crash without losing or duplicating records."""

from functools import partial

import pytest

from duebook.catalog import load_sql_queries
from duebook.fees.rule_book import RuleBook
from duebook.layout import CANONICAL_COLUMNS
from duebook.records import get_home_regions
from duebook.sources import inputs
from duebook.sources.tables import Table
from duebook.streaming import ledgers, positions, totals
from duebook.streaming.queries import stream_dedup_records
from duebook.streaming.replay import replay_rows
from tests.support.rows import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    read_rows,
    records,
    sql_rows,
    collect_sorted_tuples,
)


def test_dedup_keeps_each_record_once_with_an_original_id(spark, data_dir):
    def get_dedup_key(row):
        return tuple(row[name] for name in CANONICAL_COLUMNS)

    keys_by_id = {
        row["record_id"]: get_dedup_key(row)
        for row in read_rows(data_dir, "incoming_records")
    }

    deduped_rows = collect_dicts(stream_dedup_records(spark, data_dir))

    assert (
        len(deduped_rows)
        == len(set(keys_by_id.values()))
        == len({get_dedup_key(row) for row in deduped_rows})
    )
    assert all(
        keys_by_id[row["record_id"]] == get_dedup_key(row) for row in deduped_rows
    )


def test_written_batch_is_not_duplicated_after_crash_before_checkpoint_commit(
    spark, tmp_path, monkeypatch
):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/output"
    original_append = Table.append

    def append_then_crash(table, rows, batch):
        original_append(table, rows, batch)
        raise RuntimeError("simulated crash")

    records(spark, {}, {}).write.parquet(f"{input_dir}/first")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Table, "append", append_then_crash)
        ledgers.append_distinct_records(spark, input_dir, output_dir)
    records(spark, {}, {"city": "Elsewhere"}).write.parquet(f"{input_dir}/second")

    result_df = ledgers.append_distinct_records(spark, input_dir, output_dir)

    assert collect_sorted_tuples(result_df, "city") == [("City",), ("Elsewhere",)]


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("stream_quality_gate", "issues"),
        ("stream_late_fees", "charges"),
        ("stream_late_payment_totals", "totals"),
        ("stream_weekly_feed_totals", "totals"),
        ("stream_latest_holdings", "holdings"),
        ("stream_settlement_matching", "clock"),
    ],
)
def test_stream_recovers_from_crash_in_every_batch(
    spark, awkward_dir, tmp_path, crash_before_publishing, name, last_table
):
    raw_df = inputs.combined_feed(spark, awkward_dir)
    regions_table = Table(spark, str(tmp_path))
    regions_table.replace(get_home_regions(inputs.policy_records(spark, awkward_dir)))
    rules = RuleBook(inputs.late_fee_rules(spark, awkward_dir))
    job = {
        "stream_quality_gate": partial(ledgers.gate_raw_rows, schema=raw_df.schema),
        "stream_late_fees": partial(ledgers.charge_late_fees, rules=rules),
        "stream_late_payment_totals": partial(
            totals.total_late_payments, regions=regions_table
        ),
        "stream_weekly_feed_totals": totals.total_weekly_premiums,
        "stream_latest_holdings": positions.track_holdings,
        "stream_settlement_matching": positions.match_settlements,
    }[name]
    incoming_df = inputs.incoming_records(spark, awkward_dir)
    source_df = raw_df if name == "stream_quality_gate" else incoming_df

    def crash_and_resume(input_dir, output_dir):
        with crash_before_publishing(last_table):
            job(spark, input_dir, output_dir)
        return job(spark, input_dir, output_dir)

    result_df = replay_rows(source_df, crash_and_resume, deliveries=2)

    assert_same_rows(
        result_df, sql_rows(connect_duckdb(awkward_dir), load_sql_queries()[name])
    )


def test_late_arriving_rows_are_written_to_side_table_once(spark, tmp_path):
    df = records(
        spark,
        {"batch_date": "2024-01-01", "received_at": "2024-01-15T23:59Z"},
        {"batch_date": "2024-01-01", "received_at": "2024-01-16T00:00Z"},
    )
    for delivery in ("first", "again"):
        df.write.parquet(f"{tmp_path}/inbox/{delivery}")
        weekly_df = totals.total_weekly_premiums(
            spark, f"{tmp_path}/inbox", str(tmp_path)
        )

    assert collect_sorted_tuples(
        weekly_df, "accepted_rows", "too_late_rows", "premium"
    ) == [(1, 1, 100)]
    assert_same_rows(Table(spark, f"{tmp_path}/too_late").read(), collect_dicts(df)[1:])

"""Streaming jobs that upsert one row per holding or installment.

The stored table is the only state. Upserts take a maximum or a minimum, so the result is
unaffected by out-of-order records, duplicates or replayed batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.sql import aliased_columns
from duebook.incremental.upsert import KeyedTable
from duebook.layout import HOLDING_KEY, INSTALLMENT_KEY
from duebook.records import holdings
from duebook.runtime import run_concurrently
from duebook.sources.tables import Batch, Table
from duebook.streaming.runner import process_available_batches, read_inbox

POSITION_COLUMNS = (
    "record_id",
    "feed_day",
    "premium_amt",
    "next_premium_dt",
    "actual_premium_paid_dt",
    "policy_end_dt",
    "total_policy_amt",
    "premium_amt_paid_tilldate",
)

_MICROSECONDS_PER_HOUR = 3_600_000_000


def _get_latest_positions(rows: DataFrame) -> DataFrame:
    return holdings(rows, POSITION_COLUMNS)


def _get_earliest_events(rows: DataFrame) -> DataFrame:
    agg_exprs = aliased_columns(
        noticed_at="min(noticed_at)", settled_at="min(settled_at)"
    )
    return rows.dropna(subset=INSTALLMENT_KEY).groupBy(*INSTALLMENT_KEY).agg(*agg_exprs)


def open_holding_table(spark: SparkSession, output_folder: str) -> KeyedTable:
    """Open the table that ``track_holdings`` maintains in the output folder."""
    return KeyedTable(
        spark, f"{output_folder}/holdings", HOLDING_KEY, _get_latest_positions
    )


def track_holdings(spark: SparkSession, inbox: str, output_folder: str) -> DataFrame:
    """Upsert the latest position per customer and policy into the ``holdings`` table."""
    table = open_holding_table(spark, output_folder)

    def upsert_batch(rows: DataFrame, _: Batch) -> None:
        table.upsert(_get_latest_positions(rows))

    positions_df = read_inbox(spark, inbox).selectExpr(*HOLDING_KEY, *POSITION_COLUMNS)
    process_available_batches(positions_df, output_folder, upsert_batch, cache=False)
    return table.read()


def _open_settlement_tables(
    spark: SparkSession, output_folder: str
) -> tuple[KeyedTable, Table]:
    matches = KeyedTable(
        spark, f"{output_folder}/matches", INSTALLMENT_KEY, _get_earliest_events
    )
    return matches, Table(spark, f"{output_folder}/clock")


def match_settlements(spark: SparkSession, inbox: str, output_folder: str) -> DataFrame:
    """Match each installment's first notice with its first payment, regardless of arrival order.

    The ``matches`` table stores both timestamps. The ``clock`` table stores the high-water mark:
    the maximum ``received_at`` across all records.
    """
    matches, clock = _open_settlement_tables(spark, output_folder)
    events_df = read_inbox(spark, inbox).selectExpr(
        *INSTALLMENT_KEY,
        "IF(actual_premium_paid_dt IS NULL, received_at, NULL) AS noticed_at",
        "IF(actual_premium_paid_dt IS NULL, NULL, received_at) AS settled_at",
        "received_at",
    )

    def upsert_batch(rows: DataFrame, _: Batch) -> None:
        timestamps_df = rows.select("received_at")
        if clock.exists():
            timestamps_df = timestamps_df.union(clock.read())
        run_concurrently(
            spark,
            partial(matches.upsert, _get_earliest_events(rows)),
            partial(
                clock.replace,
                timestamps_df.selectExpr("max(received_at) AS received_at"),
            ),
        )

    process_available_batches(events_df, output_folder, upsert_batch, cache=False)
    return get_settlement_statuses(spark, output_folder)


def get_settlement_statuses(
    spark: SparkSession, output_folder: str, deadline_hours: int = 720
) -> DataFrame:
    """Return the status of each installment stored by ``match_settlements`` that has a notice.

    A paid installment is ``settled`` if paid by its deadline and ``settled_late`` otherwise. An
    unpaid installment is ``open`` until the high-water mark in ``clock`` passes the deadline, then
    ``overdue``. Status is computed at read time, so no rows need rewriting as time advances.
    """
    matches, clock = _open_settlement_tables(spark, output_folder)

    def is_past_deadline(timestamp_col: str) -> str:
        elapsed_micros_expr = f"unix_micros({timestamp_col}) - unix_micros(noticed_at)"
        return f"{elapsed_micros_expr} > {deadline_hours * _MICROSECONDS_PER_HOUR}"

    status_expr = f"""CASE
        WHEN {is_past_deadline("settled_at")} THEN 'settled_late'
        WHEN settled_at IS NOT NULL THEN 'settled'
        WHEN {is_past_deadline("now")} THEN 'overdue'
        ELSE 'open' END"""
    return (
        matches.read()
        .filter("noticed_at IS NOT NULL")
        .withColumn("now", clock.read().scalar())
        .selectExpr(
            *INSTALLMENT_KEY, "noticed_at", "settled_at", f"{status_expr} AS status"
        )
    )

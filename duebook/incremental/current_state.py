"""Current-state tables for customers and installments."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.sql import literal
from duebook.incremental.upsert import KeyedTable
from duebook.layout import CUSTOMER_COLUMNS, INSTALLMENT_KEY
from duebook.operators.picks import last_per_key
from duebook.records import RECENCY_ORDER, installments

_CUSTOMER_KEY = ("customer_id",)
_PAYMENT_COLUMNS = ("premium_amt", "actual_premium_paid_dt")


def _any_column_changed(columns: Sequence[str]) -> str:
    return " OR ".join(f"NOT old.{name} <=> offered.{name}" for name in columns)


_CUSTOMER_ACTION_EXPR = f"""CASE
    WHEN old IS NULL THEN 'inserted'
    WHEN struct(offered.feed_day) < struct(old.feed_day) THEN 'stale'
    WHEN {_any_column_changed(CUSTOMER_COLUMNS)} THEN 'updated'
    ELSE 'unchanged' END"""

_INSTALLMENT_ACTION_EXPR = f"""CASE
    WHEN old IS NULL THEN 'inserted'
    WHEN old.actual_premium_paid_dt IS NULL AND offered.actual_premium_paid_dt IS NOT NULL
        THEN 'settled'
    WHEN old.actual_premium_paid_dt IS NOT NULL AND offered.actual_premium_paid_dt IS NULL
        THEN 'unchanged'
    WHEN {_any_column_changed(_PAYMENT_COLUMNS)} THEN 'corrected'
    ELSE 'unchanged' END"""


def customer_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open a customer table in which a record never overwrites one from a later feed day."""
    return _open_ranked_table(spark, folder, _CUSTOMER_KEY, "feed_day")


def installment_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open an installment table in which an unpaid notice never overwrites a payment."""
    return _open_ranked_table(
        spark, folder, INSTALLMENT_KEY, "actual_premium_paid_dt IS NOT NULL"
    )


def update_customers(records: DataFrame, folder: str) -> DataFrame:
    """Upsert each customer's latest record into a ``customer_table``.

    Returns the stored table with the ``action`` that this batch took on each row: ``inserted``,
    ``updated``, ``unchanged``, ``stale`` or ``untouched``.
    """
    table = customer_table(records.sparkSession, folder)
    return _upsert_and_report(
        table, _get_latest_customers(records), _CUSTOMER_ACTION_EXPR, "untouched"
    )


def update_installments(records: DataFrame, folder: str) -> DataFrame:
    """Upsert notices, payments and corrections into an ``installment_table``.

    Returns the stored table with the ``action`` that this batch took on each row: ``inserted``,
    ``settled``, ``corrected`` or ``unchanged``.
    """
    incoming_df = installments(records, _PAYMENT_COLUMNS)
    table = installment_table(records.sparkSession, folder)
    return _upsert_and_report(table, incoming_df, _INSTALLMENT_ACTION_EXPR, "unchanged")


def rebuild_customers(records: DataFrame, folder: str) -> None:
    """Rebuild a ``customer_table`` from ``records``, overwriting its contents."""
    customer_table(records.sparkSession, folder).replace(_get_latest_customers(records))


def rebuild_installments(records: DataFrame, folder: str) -> None:
    """Rebuild an ``installment_table`` from ``records``, overwriting its contents."""
    installment_table(records.sparkSession, folder).replace(
        installments(records, _PAYMENT_COLUMNS)
    )


def _get_latest_customers(records: DataFrame) -> DataFrame:
    keyed_records = records.dropna(subset=_CUSTOMER_KEY)
    return last_per_key(
        keyed_records, _CUSTOMER_KEY, RECENCY_ORDER, ["feed_day", *CUSTOMER_COLUMNS]
    )


def _open_ranked_table(
    spark: SparkSession, folder: str, keys: Sequence[str], rank_expr: str
) -> KeyedTable:
    """Open a table that keeps the highest-ranked row per key, preferring the incoming row on ties."""
    resolve_conflicts = partial(
        last_per_key, keys=keys, order=[rank_expr, "is_incoming"]
    )
    return KeyedTable(spark, folder, keys, resolve_conflicts)


def _upsert_and_report(
    table: KeyedTable, incoming_df: DataFrame, action_expr: str, default_action: str
) -> DataFrame:
    existing_df = table.read() if table.exists() else incoming_df.limit(0)
    table.upsert(incoming_df)
    actions = (
        incoming_df.selectExpr(*table.keys, "struct(*) AS offered")
        .join(
            existing_df.selectExpr(*table.keys, "struct(*) AS old"), table.keys, "left"
        )
        .selectExpr(*table.keys, f"{action_expr} AS action")
    )
    return (
        table.read()
        .join(actions, table.keys, "left")
        .selectExpr(
            "* EXCEPT (action)",
            f"coalesce(action, {literal(default_action)}) AS action",
        )
    )

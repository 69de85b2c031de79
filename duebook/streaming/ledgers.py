"""Append-only streaming jobs for deduplication, data quality checks and late fee charges."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.fees.pricing import filter_late_records
from duebook.fees.rule_book import RuleBook
from duebook.functions.fees import rule_fee
from duebook.functions.sql import aliased_columns, struct_of
from duebook.layout import CANONICAL_COLUMNS, INSTALLMENT_KEY
from duebook.records import CONTENT_DIGEST
from duebook.runtime import run_concurrently
from duebook.sources.tables import Batch, Table
from duebook.staging.canonical import find_missing_keys, standardize
from duebook.streaming.runner import (
    process_available_batches,
    deduplicate_stream,
    read_inbox,
)

_PAYMENT_COLUMNS = (*INSTALLMENT_KEY, "actual_premium_paid_dt", "premium_amt")


def append_distinct_records(
    spark: SparkSession, inbox: str, output_folder: str
) -> DataFrame:
    """Append distinct records to ``records``, dropping duplicates no matter how late they arrive.

    The state store holds only content digests. Each micro-batch is a union of the full incoming
    records and the newly seen digests.
    """
    table = Table(spark, f"{output_folder}/records")
    record_sql = f"{struct_of(['record_id', *CANONICAL_COLUMNS])} AS record"
    incoming_df = read_inbox(spark, inbox).selectExpr(CONTENT_DIGEST, record_sql)
    new_digests_df = deduplicate_stream(incoming_df, ["content_digest"]).selectExpr(
        "*", "true AS is_new"
    )

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        dedup_aggs = aliased_columns(
            record="min_by(record, record.record_id)", is_new="bool_or(is_new)"
        )
        deduplicated_df = batch_df.groupBy("content_digest").agg(*dedup_aggs)
        table.append(deduplicated_df.filter("is_new").select("record.*"), batch)

    process_available_batches(
        incoming_df.unionByName(new_digests_df, allowMissingColumns=True),
        output_folder,
        append_batch,
    )
    return table.read()


def gate_raw_rows(
    spark: SparkSession,
    inbox: str,
    output_folder: str,
    schema: StructType | str,
    alert_percent: int = 2,
) -> DataFrame:
    """Standardize all incoming rows into ``standardized`` and log missing keys to ``issues``.

    Returns per-file data quality metrics computed from both tables. ``alert`` is true if more
    than ``alert_percent`` percent of a file's rows have a missing key.
    """
    standardized_table = Table(spark, f"{output_folder}/standardized")
    issues_table = Table(spark, f"{output_folder}/issues")

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        run_concurrently(
            spark,
            partial(standardized_table.append, batch_df, batch),
            partial(issues_table.append, find_missing_keys(batch_df), batch),
        )

    process_available_batches(
        standardize(read_inbox(spark, inbox, schema)), output_folder, append_batch
    )

    quality_aggs = aliased_columns(
        rows_loaded="count_if(issue IS NULL)",
        missing_customer_id="count_if(issue = 'missing_customer_id')",
        missing_policy_id="count_if(issue = 'missing_policy_id')",
        flagged_rows="count_if(issue = 'missing_customer_id' OR customer_id IS NOT NULL)",
    )
    return (
        issues_table.read()
        .select("source_file", "issue", "customer_id")
        .unionByName(
            standardized_table.read().select("source_file"), allowMissingColumns=True
        )
        .groupBy("source_file")
        .agg(*quality_aggs)
        .selectExpr("*", f"100 * flagged_rows > {alert_percent} * rows_loaded AS alert")
    )


def charge_late_fees(
    spark: SparkSession, inbox: str, output_folder: str, rules: RuleBook
) -> DataFrame:
    """Deduplicate incoming late payments and append one charge per payment to ``charges``."""
    table = Table(spark, f"{output_folder}/charges")
    late_df = filter_late_records(
        read_inbox(spark, inbox).dropna(subset=_PAYMENT_COLUMNS)
    )

    def append_charges(payments_df: DataFrame, batch: Batch) -> None:
        fee_columns = aliased_columns(
            rule_id="rule.rule_id", late_fee_amount=rule_fee("rule", "premium_amt")
        )
        table.append(
            rules.match(payments_df, _PAYMENT_COLUMNS).select(
                *payments_df.columns, *fee_columns
            ),
            batch,
        )

    process_available_batches(
        deduplicate_stream(late_df, [*_PAYMENT_COLUMNS, "region", "late_days"]),
        output_folder,
        append_charges,
    )
    return table.read()

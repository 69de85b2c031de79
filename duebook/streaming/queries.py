"""Queries that replay an input table through a streaming job and return the job's result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.fees.rule_book import RuleBook
from duebook.layout import CANONICAL_COLUMNS
from duebook.records import get_home_regions
from duebook.runtime import new_work_folder
from duebook.sources import inputs
from duebook.sources.tables import Table
from duebook.streaming import ledgers, positions, totals
from duebook.streaming.daily_feeds import load_landed_files
from duebook.streaming.replay import replay_files, replay_rows


def load_daily_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed file exactly once and return the master table."""
    master_df = replay_files(
        inputs.feed_files(spark, data_dir), partial(load_landed_files, spark)
    )
    return master_df.selectExpr(
        "source_file", "row_no", "detected_day", *CANONICAL_COLUMNS
    )


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming records across all feeds."""
    job = partial(ledgers.append_distinct_records, spark)
    return replay_rows(inputs.incoming_records(spark, data_dir), job)


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize raw rows and return counts of loaded rows and missing keys per file."""
    raw_df = inputs.combined_feed(spark, data_dir)
    return replay_rows(
        raw_df, partial(ledgers.gate_raw_rows, spark, schema=raw_df.schema)
    )


def stream_late_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fee rules and return one charge per incoming late payment."""
    rules = RuleBook(inputs.late_fee_rules(spark, data_dir))
    job = partial(ledgers.charge_late_fees, spark, rules=rules)
    return replay_rows(inputs.incoming_records(spark, data_dir), job)


def stream_late_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming late payments by the customer's region in the master table."""
    regions_table = Table(spark, new_work_folder(spark, "customer_regions"))
    regions_table.replace(get_home_regions(inputs.policy_records(spark, data_dir)))
    job = partial(totals.total_late_payments, spark, regions=regions_table)
    return replay_rows(inputs.incoming_records(spark, data_dir), job)


def stream_weekly_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum premiums by region and business week, excluding records past the allowed lateness."""
    job = partial(totals.total_weekly_premiums, spark)
    return replay_rows(inputs.incoming_records(spark, data_dir), job)


def stream_latest_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position per customer and policy from out-of-order records."""
    job = partial(positions.track_holdings, spark)
    return replay_rows(inputs.incoming_records(spark, data_dir), job)


def stream_settlement_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each premium notice with its matching payment, if any, and settlement status."""
    job = partial(positions.match_settlements, spark)
    return replay_rows(inputs.incoming_records(spark, data_dir), job)

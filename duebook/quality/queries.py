"""Data quality queries over a data folder. Issue tables are written to a new working folder."""

from pyspark.sql import DataFrame, SparkSession

from duebook.layout import CANONICAL_COLUMNS
from duebook.quality import deliveries, ledger_checks, raw_values, record_checks
from duebook.quality.address_repair import find_address_repairs
from duebook.records import deduplicate_records
from duebook.runtime import new_work_folder
from duebook.sources.archive import archive_to_chunks
from duebook.sources.inputs import (
    combined_feed,
    feed_files,
    policy_records,
    read_repartitioned_feed,
)
from duebook.sources.tables import store, store_issues
from duebook.staging.canonical import find_missing_keys
from duebook.staging.files import read_headers


def flag_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records missing a customer or policy id, without removing them from the master."""
    records_df = policy_records(spark, data_dir).selectExpr(
        "record_id", *CANONICAL_COLUMNS
    )
    return store_issues(
        find_missing_keys(records_df), new_work_folder(spark, "missing_keys")
    )


def flag_parse_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unparseable dates and amounts that cleaning would silently convert to null."""
    problems_df = raw_values.parse_problems(read_repartitioned_feed(spark, data_dir))
    return store(problems_df, new_work_folder(spark, "parse_problems"))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records with invalid dates, amounts or policy types."""
    violations_df = record_checks.rule_violations(policy_records(spark, data_dir))
    return store(violations_df, new_work_folder(spark, "rule_violations"))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting attributes; a dimension table can keep only one version."""
    return record_checks.find_key_conflicts(policy_records(spark, data_dir))


def dedup_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, adding the occurrence count and the first and last feed day."""
    return deduplicate_records(policy_records(spark, data_dir))


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for missing values, cardinality, padding and length."""
    return raw_values.profile_columns(read_repartitioned_feed(spark, data_dir))


def audit_country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which spellings country standardization recognizes and which it just overwrites."""
    return raw_values.summarize_country_spellings(combined_feed(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed header layouts and how each differs from the most common one."""
    return deliveries.summarize_header_layouts(
        read_headers(archive_to_chunks(feed_files(spark, data_dir)))
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each region's daily feed was on time, late or missing."""
    return deliveries.build_delivery_calendar(policy_records(spark, data_dir))


def daily_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged installments in each region's daily feed."""
    return deliveries.count_feed_changes(policy_records(spark, data_dir))


def premium_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find premiums far enough from their product's median to suggest data entry errors."""
    return record_checks.find_premium_outliers(policy_records(spark, data_dir))


def audit_report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the record counts and premium excluded from regional reports, by reason."""
    return record_checks.compute_report_coverage(policy_records(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Draw a reproducible sample of 50 late payments per region and year for manual fee review."""
    return record_checks.sample_late_payments(
        policy_records(spark, data_dir), seed=seed
    )


def missed_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each holding's due dates and estimate the missing premium."""
    return ledger_checks.find_installment_gaps(policy_records(spark, data_dir))


def running_total_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose paid-to-date total is inconsistent with the previous total."""
    return ledger_checks.find_running_total_mismatches(policy_records(spark, data_dir))


def premium_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change that a later feed made to an installment's amount."""
    return ledger_checks.find_premium_corrections(policy_records(spark, data_dir))


def repair_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing regions, states and cities that can be imputed from the postal code."""
    return find_address_repairs(policy_records(spark, data_dir))

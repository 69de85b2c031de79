"""Queries for the seven standard reports, computed from the master table in a data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.inputs import policy_records
from duebook.warehouse.reports import MasterReports

REPORT_DATE = datetime.date(2025, 1, 1)


def _load_reports(spark: SparkSession, data_dir: str) -> MasterReports:
    return MasterReports(policy_records(spark, data_dir))


def customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by region."""
    return _load_reports(spark, data_dir).customers_by_region()


def policies_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by policy type."""
    return _load_reports(spark, data_dir).policies_by_type()


def premium_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum premiums and policy amounts by customer region."""
    return _load_reports(spark, data_dir).premium_by_region()


def late_payments_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average delay and estimated fees for late payments by customer region."""
    return _load_reports(spark, data_dir).late_payments_by_region()


def policies_ending_soon(
    spark: SparkSession, data_dir: str, as_of: datetime.date = REPORT_DATE
) -> DataFrame:
    """List policy records ending within a year of ``as_of``, with product, customer and region."""
    return _load_reports(spark, data_dir).policies_ending_soon(as_of).drop("record_id")


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer names by total paid-to-date amount."""
    return _load_reports(spark, data_dir).top_customers()


def punctuality_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average delay and on-time payment count by policy type."""
    return _load_reports(spark, data_dir).punctuality_by_type()

"""Analytical queries over the master table in a data folder."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from duebook.analytics import customers, payments, portfolio, receivables, sketches
from duebook.runtime import new_work_folder
from duebook.sources.inputs import policy_records
from duebook.sources.tables import store
from duebook.warehouse.queries import REPORT_DATE

AGING_DATE = datetime.date(2024, 12, 1)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of customer segment, marital status and address."""
    history_df = customers.build_customer_scd2(policy_records(spark, data_dir))
    return store(history_df, new_work_folder(spark, "dim_customer_history"))


def marital_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes in each customer's marital status across the daily feeds."""
    return customers.detect_marital_status_changes(policy_records(spark, data_dir))


def policy_type_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count policy type transitions between customers' consecutive policies."""
    return customers.count_policy_type_transitions(policy_records(spark, data_dir))


def premium_by_region_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the premium reported under a customer's first region by each record's region."""
    return customers.split_premiums_by_record_region(policy_records(spark, data_dir))


def top_customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top ten customers by their latest paid-to-date amounts."""
    return customers.rank_top_customers_by_region(policy_records(spark, data_dir))


def late_payment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more late installments per customer and policy."""
    return payments.find_late_streaks(policy_records(spark, data_dir))


def punctuality_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment delays by gender and age at policy start."""
    return payments.summarize_delays_by_age(policy_records(spark, data_dir))


def monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return premiums due and collected per region and month, with the outstanding balance."""
    return receivables.aggregate_monthly_collections(policy_records(spark, data_dir))


def overdue_aging(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AGING_DATE
) -> DataFrame:
    """Return premiums overdue on ``as_of`` by aging bucket, with accrued fees."""
    return receivables.compute_overdue_aging(policy_records(spark, data_dir), as_of)


def collection_curve(
    spark: SparkSession, data_dir: str, as_of: datetime.date = REPORT_DATE
) -> DataFrame:
    """Return collection rates by region and due month at 0, 30, 60, 90 and 180 days past due."""
    return receivables.compute_collection_curve(policy_records(spark, data_dir), as_of)


def lapsed_holdings(
    spark: SparkSession, data_dir: str, as_of: datetime.date = REPORT_DATE
) -> DataFrame:
    """Return holdings whose payments stopped over 60 days before ``as_of``, with their arrears."""
    return receivables.find_lapsed_holdings(policy_records(spark, data_dir), as_of)


def delay_state_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the number of on-time, late and unpaid holdings over twelve installments."""
    return payments.project_delay_states(policy_records(spark, data_dir))


def premium_by_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate premiums by the customer's last known segment as of the due date."""
    return portfolio.aggregate_premiums_by_segment(policy_records(spark, data_dir))


def premium_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up customers, premiums and policy amounts by region, type and year, with subtotals."""
    return portfolio.roll_up_premiums(policy_records(spark, data_dir))


def premium_schedule(
    spark: SparkSession, data_dir: str, as_of: datetime.date = REPORT_DATE
) -> DataFrame:
    """Return each holding's due dates for the twelve months from ``as_of``."""
    return portfolio.schedule_premiums(policy_records(spark, data_dir), as_of)


def cover_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-force policy counts and sums insured per region over the portfolio's lifetime."""
    return portfolio.compute_monthly_coverage(policy_records(spark, data_dir))


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per region and month using only stored sketches."""
    sketches_df = sketches.customer_sketches(policy_records(spark, data_dir))
    return sketches.estimate_distinct_customers(
        store(sketches_df, new_work_folder(spark, "customer_sketches"))
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delay of each product's late payments."""
    return sketches.estimate_delay_quantiles(policy_records(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent products, customers and postal codes."""
    return sketches.estimate_frequent_keys(policy_records(spark, data_dir))

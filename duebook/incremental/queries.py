"""Queries that seed a table from a data directory's master table, then apply the incoming batch."""

from pyspark.sql import DataFrame, SparkSession

from duebook.incremental.addresses import extend_addresses
from duebook.incremental.current_state import update_customers, update_installments
from duebook.incremental.regional_premiums import refresh_regional_premiums
from duebook.layout import CANONICAL_COLUMNS, CUSTOMER_COLUMNS
from duebook.runtime import new_work_folder
from duebook.sources.inputs import incoming_records, policy_records
from duebook.sources.tables import Batch


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming batch and return each customer's current attributes and ``action``."""
    folder = new_work_folder(spark, "customers")
    update_customers(policy_records(spark, data_dir), folder)
    updated_customers = update_customers(incoming_records(spark, data_dir), folder)
    return updated_customers.selectExpr(
        "customer_id", "action", "feed_day", *CUSTOMER_COLUMNS
    )


def upsert_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming batch and return each installment's amount, payment date and ``action``."""
    folder = new_work_folder(spark, "installments")
    update_installments(policy_records(spark, data_dir), folder)
    return update_installments(incoming_records(spark, data_dir), folder)


def extend_address_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address dimension after appending new addresses from the incoming batch."""
    folder = new_work_folder(spark, "dim_address")
    extend_addresses(policy_records(spark, data_dir), folder)
    return extend_addresses(incoming_records(spark, data_dir), folder)


def refresh_premium_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional premium report, refreshed incrementally from the incoming batch."""
    folder = new_work_folder(spark, "regional_premiums")
    refresh_regional_premiums(policy_records(spark, data_dir), folder, Batch("master"))
    deduplicated_records = incoming_records(spark, data_dir).dropDuplicates(
        ["record_id"]
    )
    return refresh_regional_premiums(deduplicated_records, folder, Batch("incoming"))

"""Jobs that incrementally update the stored tables of a book of business."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.errors import IntegrityError
from duebook.fees.rule_book import RuleBook
from duebook.incremental.addresses import extend_addresses
from duebook.incremental.current_state import (
    rebuild_customers,
    rebuild_installments,
    update_customers,
    update_installments,
)
from duebook.incremental.master import Master
from duebook.incremental.regional_premiums import (
    CUSTOMER_REGIONS_TABLE,
    REPORT_TABLE,
    refresh_regional_premiums,
)
from duebook.plans.fee_jobs import RULE_TABLE
from duebook.runtime import run_concurrently
from duebook.sources import storage
from duebook.sources.tables import Batch, Table
from duebook.staging.canonical import to_master_schema
from duebook.staging.stage_tables import read_stage
from duebook.streaming import ledgers, totals

MASTER = "master"

# Marker file holding the number of the most recently started reload batch.
_RELOAD_MARKER = "reload.json"


def apply_batch(
    spark: SparkSession, batch_path: str, book_folder: str, number: int
) -> None:
    """Apply a batch of standardized records to every stored table of a book.

    Updates ``master``, ``customers``, ``installments``, ``dim_address`` and
    ``premium_by_region``; the first batch creates them. Batch numbers must be increasing.
    After a failure, rerun the same batch.
    """
    _require_finished_reload(spark, book_folder)
    batch_df = to_master_schema(read_stage(spark, batch_path))
    master = Master(spark, f"{book_folder}/{MASTER}")
    deduped_df = batch_df.dropDuplicates(["record_id"])
    run_concurrently(
        spark,
        partial(
            master.merge if master.table.exists() else master.load,
            batch_df,
            f"batch {number}",
        ),
        partial(update_customers, batch_df, f"{book_folder}/customers"),
        partial(update_installments, batch_df, f"{book_folder}/installments"),
        partial(extend_addresses, batch_df, f"{book_folder}/dim_address"),
        partial(
            refresh_regional_premiums, deduped_df, book_folder, Batch("batches", number)
        ),
    )


def reload_files(
    spark: SparkSession, batch_path: str, book_folder: str, number: int
) -> None:
    """Replace master records with the batch's records from the same source files.

    Deletes cannot be applied incrementally to current-state tables or aggregates, so customers,
    installments and the regional report are rebuilt from the master. The book accepts no other
    batch until the rebuild completes. After a failure, rerun the same batch.
    """
    batch = Batch("reloads", number)
    report = Table(spark, f"{book_folder}/{REPORT_TABLE}")
    if report.current().holds(batch):
        return
    batch_df = to_master_schema(read_stage(spark, batch_path))
    master = Master(spark, f"{book_folder}/{MASTER}")
    storage.write_json(spark, f"{book_folder}/{_RELOAD_MARKER}", {"batch": number})
    master.replace_files(batch_df, f"batch {number}")

    load_order_key = (
        "struct(int(substring_index(origin, ' ', -1)) AS batch, record_id) AS record_id"
    )
    master_df = master.read().selectExpr("* EXCEPT (record_id)", load_order_key)
    run_concurrently(
        spark,
        partial(rebuild_customers, master_df, f"{book_folder}/customers"),
        partial(rebuild_installments, master_df, f"{book_folder}/installments"),
        partial(extend_addresses, batch_df, f"{book_folder}/dim_address"),
    )
    refresh_regional_premiums(master_df, book_folder, batch, anew=True)


def _require_finished_reload(spark: SparkSession, book_folder: str) -> None:
    if storage.exists(spark, marker_path := f"{book_folder}/{_RELOAD_MARKER}"):
        number = storage.read_json(spark, marker_path)["batch"]
        if (
            not Table(spark, f"{book_folder}/{REPORT_TABLE}")
            .current()
            .holds(Batch("reloads", number))
        ):
            raise IntegrityError(
                f"the book is stale until reloading batch {number} has finished"
            )


def stream_charges(
    spark: SparkSession, inbox: str, output_folder: str, warehouse_folder: str
) -> DataFrame:
    """Charge each late payment in the inbox exactly once, using the warehouse's fee rules."""
    rules = RuleBook(Table(spark, f"{warehouse_folder}/{RULE_TABLE}").read())
    return ledgers.charge_late_fees(spark, inbox, output_folder, rules)


def stream_late_totals(
    spark: SparkSession, inbox: str, output_folder: str, book_folder: str
) -> DataFrame:
    """Aggregate the inbox's late payments by region, using the book's customer-region lookup."""
    regions_table = Table(spark, f"{book_folder}/{CUSTOMER_REGIONS_TABLE}")
    return totals.total_late_payments(spark, inbox, output_folder, regions_table)

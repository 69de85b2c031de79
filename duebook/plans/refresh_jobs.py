"""Initial and incremental loads that keep a master, star schema and reports in sync in one folder.

Each change is a single atomic load, so ``read_snapshot`` never sees a partial update. In the stored
master and facts, ``record_id`` is the global sequence number; ``origin`` and ``sent_id`` identify
the source batch and the record's id within it. Both tables are partitioned by month received, and a
batch rewrites only the partitions that contain one of its files.
"""

import datetime
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.sql import literal, aliased_columns
from duebook.incremental.master import MONTH_COLUMN, RECEIVED_MONTH, without_files
from duebook.layout import ADDRESS_COLUMNS, RECORD_TYPES
from duebook.operators.joins import FACT_COUNT_COLUMN, hot_among
from duebook.operators.numbering import add_row_numbers
from duebook.plans.warehouse_jobs import open_to_sql, write_reports
from duebook.runtime import checkpointed, run_concurrently
from duebook.sources.tables import read_snapshot
from duebook.staging.canonical import to_master_schema
from duebook.staging.stage_tables import read_stage
from duebook.warehouse import star
from duebook.warehouse.loads import Load

MASTER = "master"


def start_warehouse(
    spark: SparkSession, master_path: str, warehouse_folder: str, as_of: datetime.date
) -> dict[str, DataFrame]:
    """Run the initial load of the master, its five warehouse tables and seven reports."""
    records = to_master_schema(read_stage(spark, master_path)).selectExpr(
        "*", "record_id AS sent_id"
    )
    empty_addresses_df = star.dim_address(records.limit(0))
    return _overwrite_months(
        _to_storage_schema(records, "master"),
        None,
        empty_addresses_df,
        warehouse_folder,
        as_of,
    )


def refresh_warehouse(
    spark: SparkSession,
    batch_path: str,
    warehouse_folder: str,
    as_of: datetime.date,
    origin: str = "incoming",
) -> dict[str, DataFrame]:
    """Apply a batch of new and re-sent files to the stored master, star schema and reports.

    Existing records from re-sent files are deleted, and incoming records are appended after all
    retained ones. The result matches a full rebuild from that master, except that address keys
    stay stable. Reapplying the same batch is idempotent.
    """
    snapshot = read_snapshot(spark, warehouse_folder, star.FACT_TABLE)
    batch_df = to_master_schema(read_stage(spark, batch_path))
    by_file = snapshot[MASTER].groupBy("source_file", MONTH_COLUMN)
    stored_files, resent = run_concurrently(
        spark,
        partial(checkpointed, by_file.agg(*aliased_columns(last_id="max(record_id)"))),
        partial(checkpointed, batch_df.select("source_file").distinct()),
    )
    (affected_months, retained_df), max_id = run_concurrently(
        spark,
        partial(without_files, snapshot[MASTER], resent, stored_files),
        partial(_get_max_retained_id, stored_files, resent),
    )
    deduplicated_df = batch_df.distinct().withColumnRenamed("record_id", "sent_id")
    new_df = _to_storage_schema(
        add_row_numbers(deduplicated_df, ["sent_id"], "record_id", max_id + 1), origin
    )
    return _overwrite_months(
        new_df.unionByName(retained_df),
        affected_months,
        snapshot["dim_address"],
        warehouse_folder,
        as_of,
    )


def _get_max_retained_id(stored_files: DataFrame, resent: DataFrame) -> int:
    retained_files_df = stored_files.join(resent, "source_file", "left_anti")
    return retained_files_df.selectExpr("coalesce(max(last_id), 0)").first()[0]


def _to_storage_schema(records: DataFrame, origin: str) -> DataFrame:
    origin_expr = f"{literal(origin)} AS origin"
    return records.selectExpr(origin_expr, "sent_id", *RECORD_TYPES, RECEIVED_MONTH)


def _overwrite_months(
    changed_df: DataFrame,
    replaced_months: Collection[int] | None,
    existing_addresses_df: DataFrame,
    folder: str,
    as_of: datetime.date,
) -> dict[str, DataFrame]:
    """Replace the given month partitions with ``changed_df`` and refresh all derived tables."""
    spark = changed_df.sparkSession
    load = Load(spark, folder, star.FACT_TABLE)
    load.write_partitions(MASTER, changed_df, MONTH_COLUMN, replaced_months)
    master_df = load.tables[MASTER]

    master_addresses_df = checkpointed(star.first_seen_addresses(master_df))
    unmatched_df = master_addresses_df.join(
        existing_addresses_df, list(ADDRESS_COLUMNS), "left_anti"
    )
    new_addresses_df = star.number_addresses(
        unmatched_df, start=existing_addresses_df.count() + 1
    )
    load.write("dim_address", existing_addresses_df.unionByName(new_addresses_df))

    address_args = load.tables["dim_address"], hot_among(
        master_addresses_df, ADDRESS_COLUMNS, FACT_COUNT_COLUMN
    )
    facts_df = star.fact_policy_payments(
        changed_df, *address_args, keep=["origin", "sent_id", MONTH_COLUMN]
    )
    run_concurrently(
        spark,
        partial(
            load.write_partitions,
            star.FACT_TABLE,
            facts_df,
            MONTH_COLUMN,
            replaced_months,
        ),
        load.writer("dim_customer", star.dim_customer, master_df, *address_args),
        load.writer("dim_policy", star.dim_policy, master_df),
        load.writer("dim_date", star.dim_date, master_df),
    )
    write_reports(star.Warehouse.among(load.tables), as_of, load.write)
    load.publish(star.KEYS)
    return open_to_sql(spark, folder)

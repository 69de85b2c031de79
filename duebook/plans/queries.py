"""Each query runs one job on the tables of a data folder, writing to a new working folder."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from duebook.layout import AMOUNT_COLUMNS, CANONICAL_COLUMNS
from duebook.operators.joins import find_hot_keys, salted_join
from duebook.plans import fee_jobs, pipeline, refresh_jobs, stage_jobs
from duebook.runtime import run_concurrently, new_work_folder
from duebook.sources.inputs import (
    late_fee_rules,
    policy_records,
    table_path,
    unpack_feeds,
)
from duebook.sources.tables import Table, store
from duebook.staging.date_notation import DateParser
from duebook.staging.ingest import read_raw_rows
from duebook.staging.summaries import compute_output_metrics
from duebook.warehouse import surrogate
from duebook.warehouse.queries import REPORT_DATE


def _make_folder_paths(spark: SparkSession, *names: str) -> list[str]:
    root = new_work_folder(spark, "job")
    return [f"{root}/{name}" for name in names]


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all readable feed files, each with its header and source metadata."""
    raw_folder = unpack_feeds(spark, data_dir)
    staging_folder = new_work_folder(spark, "staging")
    return read_raw_rows(
        stage_jobs.ingest(spark, raw_folder, staging_folder)
    ).selectExpr(
        "source_file",
        "row_no",
        "feed_region AS region",
        "detected_day",
        "batch_date",
        "header",
        "cells",
    )


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and clean the combined feed, add age, delay and row hash, and deduplicate per file."""
    folders = _make_folder_paths(spark, "staging", "reports")
    return stage_jobs.clean(
        spark, *folders, source=table_path(data_dir, "combined_feed")
    )


def standardize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the combined feed to the canonical schema, preserving every row."""
    folders = _make_folder_paths(spark, "staging", "reports")
    standardized_df = stage_jobs.standardize(
        spark, *folders, source=table_path(data_dir, "combined_feed")
    )
    return standardized_df.selectExpr("row_id", "detected_day", *CANONICAL_COLUMNS)


def fix_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master with the country normalized to a single label."""
    source = table_path(data_dir, "policy_records")
    normalized_df = stage_jobs.fix_country(
        spark, new_work_folder(spark, "staging"), source
    )
    return normalized_df.selectExpr("record_id", *CANONICAL_COLUMNS)


def export_clean_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fully cleaned master to CSV and read it back."""
    folders = _make_folder_paths(spark, "staging", "reports")
    return stage_jobs.export_master(
        spark, *folders, source=table_path(data_dir, "combined_feed")
    )


def reconcile_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts before and after cleaning and standardizing."""
    folders = _make_folder_paths(spark, "staging", "reports")
    source = table_path(data_dir, "combined_feed")
    stage_jobs.clean(spark, *folders, source=source)
    stage_jobs.standardize(spark, *folders)
    return stage_jobs.reconcile(spark, *folders, source=source)


def write_csv_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging jobs with CSV intermediates and return metrics for each output."""
    staging_folder, reports_folder = _make_folder_paths(spark, "staging", "reports")
    stage_jobs.run_stages(
        spark, unpack_feeds(spark, data_dir), staging_folder, reports_folder, "csv"
    )
    outputs = {
        "combined": Table(spark, f"{staging_folder}/{stage_jobs.COMBINED}"),
        "cleaned": Table(spark, f"{staging_folder}/{stage_jobs.CLEANED}"),
        "standardized": Table(spark, f"{staging_folder}/{stage_jobs.STANDARDIZED}"),
        "fixed": Table(spark, f"{staging_folder}/{stage_jobs.COUNTRY_FIXED}"),
        "issues": Table(spark, f"{reports_folder}/{stage_jobs.MISSING_KEYS}"),
    }
    stage_metrics = (
        compute_output_metrics(
            stage,
            table.read(),
            by_day=stage not in ("fixed", "issues"),
            canonical=stage not in ("combined", "cleaned"),
        )
        for stage, table in outputs.items()
        if table.exists()
    )
    return reduce(DataFrame.union, stage_metrics)


def feeds_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw feed files and return the rows of all seven reports."""
    raw_folder = unpack_feeds(spark, data_dir)
    output_folder = new_work_folder(spark, "pipeline")
    reports = pipeline.run_pipeline(spark, raw_folder, output_folder, REPORT_DATE)
    return pipeline.summarize_reports(reports)


def load_fee_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed row of the fee rule sheet with its status: loaded, superseded or invalid."""
    sheet_path = table_path(data_dir, "fee_rule_sheet")
    return fee_jobs.load_rules(spark, sheet_path, new_work_folder(spark, "warehouse"))


def compute_late_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fee rules to the stored payment facts; return the late days, applied rule and fees."""
    folder = new_work_folder(spark, "warehouse")
    facts_df = surrogate.select_payment_measures(policy_records(spark, data_dir))
    run_concurrently(
        spark,
        lambda: store(facts_df, f"{folder}/{surrogate.FACT_TABLE}"),
        lambda: store(
            late_fee_rules(spark, data_dir), f"{folder}/{fee_jobs.RULE_TABLE}"
        ),
    )
    return fee_jobs.apply_late_fees(spark, folder).selectExpr(
        "record_id",
        "late_days",
        "rule_id",
        "flat_fee",
        "percentage_fee",
        "late_fee_amount",
    )


def fee_sheet_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fees charged under the sheet's rules by region, segment, policy type and year paid."""
    master_path, sheet_path = (
        table_path(data_dir, name) for name in ("policy_records", "fee_rule_sheet")
    )
    tables = fee_jobs.load_priced_warehouse(
        spark, master_path, sheet_path, new_work_folder(spark, "warehouse")
    )
    return tables[fee_jobs.REPORT_TABLE]

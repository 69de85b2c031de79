"""Staging jobs: ingest, clean, standardize, fix the country, export and reconcile.

Each job after ingest reads its upstream table from the staging folder, or from ``source`` if
given, and returns its persisted output. Staged tables are partitioned by ``detected_day``.
Summary row counts are computed from files, so task retries cannot inflate them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.errors import MissingInputError
from duebook.functions.dates import FEED_DATE_FORMATS
from duebook.quality.reconciliation import (
    validate_stage_counts,
    validate_cleaned_rows,
    count_stage_rows,
)
from duebook.runtime import run_concurrently
from duebook.sources.landing import LandingFolder, Pieces
from duebook.sources.storage import read_json, write_json
from duebook.sources.tables import Table, store, store_issues
from duebook.staging import canonical, cleaning, files
from duebook.staging.date_notation import DateParser
from duebook.staging.days import DAY_COLUMN, DayPartitioner
from duebook.staging.export import deep_clean
from duebook.staging.ingest import combine_in_load_order, inspect_feeds
from duebook.staging.stage_tables import read_stage, write_stage
from duebook.staging.summaries import summarize_cleaning, summarize_standardizing

# Table names in the staging folder.
COMBINED = "combined"
CLEANED = "cleaned"
STANDARDIZED = "standardized"
COUNTRY_FIXED = "standardized_fixed"
EXPORTED = "clean_master"
UNREADABLE_DATES = "unreadable_dates"

# Issue table name in the report folder.
MISSING_KEYS = "missing_keys"

_CLEANING_SUMMARY = "cleaning_summary.json"


def ingest(
    spark: SparkSession,
    raw_folder: str,
    staging_folder: str,
    file_format: str = "parquet",
    dates: DateParser | None = None,
) -> Pieces:
    """Combine the CSV files under a raw folder into one table and report unreadable files.

    If ``dates`` is given, dates are converted to ISO format and unparseable ones are reported too.
    Returns the inspected files, which ``read_raw_rows`` can use to retrieve any original row.
    """
    feeds = inspect_feeds(LandingFolder(spark, raw_folder).pieces())
    if dates:
        feeds = dates.study(feeds)
    failed_files_df = files.failed_files(files.build_file_report(feeds.rows))
    combined_df, summary, _ = run_concurrently(
        spark,
        partial(combine_in_load_order, feeds, dates.iso_cells() if dates else "cells"),
        files.ingest_summary(feeds.rows).first,
        partial(store, failed_files_df, f"{staging_folder}/failed_files"),
    )
    if summary["total_raw_files_scanned"] == 0:
        raise MissingInputError(f"there is no CSV file under {raw_folder}")
    if summary["total_raw_files_scanned"] == len(summary["failed_files"]):
        raise MissingInputError(f"none of the CSV files under {raw_folder} can be read")

    if dates:
        store(dates.unreadable_cells(feeds), f"{staging_folder}/{UNREADABLE_DATES}")
    write_stage(combined_df, f"{staging_folder}/{COMBINED}", file_format)
    write_json(spark, f"{staging_folder}/ingest_summary.json", summary.asDict())
    return feeds


def clean(
    spark: SparkSession,
    staging_folder: str,
    report_folder: str,
    source: str | None = None,
    file_format: str = "parquet",
    date_formats: Sequence[str] = FEED_DATE_FORMATS,
    tasks: DayPartitioner | None = None,
) -> DataFrame:
    """Cast and normalize the combined table, and deduplicate rows within each source file.

    Pass ``tasks`` if the daily row counts are known; otherwise computing them takes an extra scan.
    """
    combined_df = read_stage(
        spark, source or f"{staging_folder}/{COMBINED}", spread_out=True
    )
    target = f"{staging_folder}/{CLEANED}"
    if tasks is None and DAY_COLUMN in combined_df.columns:
        tasks = DayPartitioner(combined_df)
    cleaned_df = write_stage(
        cleaning.clean(combined_df, date_formats, tasks), target, file_format
    )

    input_count = tasks.row_count if tasks else None
    summary = summarize_cleaning(combined_df, cleaned_df, input_count).first().asDict()
    write_json(
        spark,
        f"{report_folder}/{_CLEANING_SUMMARY}",
        summary | {"cleaned_file": target},
    )
    return cleaned_df


def standardize(
    spark: SparkSession,
    staging_folder: str,
    report_folder: str,
    source: str | None = None,
    file_format: str = "parquet",
    date_formats: Sequence[str] = FEED_DATE_FORMATS,
    rows_in: int | None = None,
) -> DataFrame:
    """Convert the cleaned table to the canonical schema and report rows with missing keys.

    Pass ``rows_in`` if the input row count is known; otherwise computing it takes an extra scan.
    """
    cleaned_df = read_stage(
        spark, source or f"{staging_folder}/{CLEANED}", spread_out=True
    )
    target = f"{staging_folder}/{STANDARDIZED}"
    issue_folder = f"{report_folder}/{MISSING_KEYS}"
    canonical_df = canonical.standardize(cleaned_df, date_formats=date_formats)
    standardized_df = write_stage(canonical_df, target, file_format)

    summary = (
        summarize_standardizing(cleaned_df, standardized_df, rows_in).first().asDict()
    )
    has_issues = any(summary[name] for name in canonical.MISSING_KEY_COUNTS)
    store_issues(
        canonical.find_missing_keys(standardized_df),
        issue_folder,
        has_issues,
        file_format,
    )
    paths = {
        "standardized_file": target,
        "issues_file": issue_folder if has_issues else None,
    }
    write_json(spark, f"{report_folder}/standardize_summary.json", summary | paths)
    return standardized_df


def fix_country(
    spark: SparkSession,
    staging_folder: str,
    source: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write a separate copy of the standardized table with a single country label."""
    standardized_df = read_stage(
        spark, source or f"{staging_folder}/{STANDARDIZED}", spread_out=True
    )
    fixed_df = canonical.standardize_country(standardized_df)
    return write_stage(fixed_df, f"{staging_folder}/{COUNTRY_FIXED}", file_format)


def run_stages(
    spark: SparkSession,
    raw_folder: str,
    staging_folder: str,
    report_folder: str,
    file_format: str = "parquet",
    dates: DateParser | None = None,
) -> None:
    """Ingest, clean, standardize and fix the country; each stage reads the previous one's output.

    Counting CSV rows requires a full parse, so each stage reuses the upstream row counts.
    """
    feeds = ingest(spark, raw_folder, staging_folder, file_format, dates)
    readable_df = files.tag_lineage(feeds.rows.filter(f"status = '{files.READABLE}'"))
    tasks = DayPartitioner(readable_df, "piece_rows")
    clean(spark, staging_folder, report_folder, file_format=file_format, tasks=tasks)
    cleaned_rows = read_json(spark, f"{report_folder}/{_CLEANING_SUMMARY}")[
        "cleaned_rows"
    ]
    standardize(
        spark,
        staging_folder,
        report_folder,
        file_format=file_format,
        rows_in=cleaned_rows,
    )
    fix_country(spark, staging_folder, file_format=file_format)


def export_master(
    spark: SparkSession,
    staging_folder: str,
    report_folder: str,
    source: str | None = None,
) -> DataFrame:
    """Deep-clean the combined table and export it as a deduplicated CSV master table.

    The summary includes the CSV output folder for downstream consumers.
    """
    combined_df = read_stage(
        spark, source or f"{staging_folder}/{COMBINED}", spread_out=True
    )
    target = f"{staging_folder}/{EXPORTED}"
    master_df = write_stage(deep_clean(combined_df), target, "csv")

    rows_in, rows_out = run_concurrently(spark, combined_df.count, master_df.count)
    summary = {
        "rows_in": rows_in,
        "rows_out": rows_out,
        "duplicates_dropped": rows_in - rows_out,
        "master_file": Table(spark, target).paths()[0],
    }
    write_json(spark, f"{report_folder}/export_summary.json", summary)
    return master_df


def reconcile(
    spark: SparkSession,
    staging_folder: str,
    report_folder: str,
    source: str | None = None,
    date_formats: Sequence[str] = FEED_DATE_FORMATS,
) -> DataFrame:
    """Reconcile daily row counts across the stored combined, cleaned and standardized tables.

    Fails if the counts are inconsistent or if cleaning dropped anything other than duplicates.
    """
    combined_df = read_stage(
        spark, source or f"{staging_folder}/{COMBINED}", spread_out=True
    )
    cleaned_df = read_stage(spark, f"{staging_folder}/{CLEANED}")
    counts_df = count_stage_rows(
        combined_df, cleaned_df, read_stage(spark, f"{staging_folder}/{STANDARDIZED}")
    )
    stored_counts_df = store(counts_df, f"{report_folder}/reconciliation")
    validate_stage_counts(stored_counts_df)
    validate_cleaned_rows(combined_df, cleaned_df, date_formats)
    return stored_counts_df

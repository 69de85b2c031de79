"""Queries over the raw and combined feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from duebook.runtime import checkpointed, new_work_folder
from duebook.sources import storage
from duebook.sources.archive import archive_to_chunks
from duebook.sources.inputs import (
    combined_feed,
    feed_files,
    read_repartitioned_feed,
    unpack_feeds,
)
from duebook.sources.landing import LandingFolder
from duebook.sources.tables import store
from duebook.staging import files, layouts, names, summaries
from duebook.staging.canonical import standardize
from duebook.staging.cleaning import clean
from duebook.staging.date_notation import infer_dates
from duebook.staging.ingest import inspect_feeds


def _load_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_to_chunks(feed_files(spark, data_dir))


def skip_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result of each landed CSV file and write out the failures."""
    chunks = LandingFolder(spark, unpack_feeds(spark, data_dir)).pieces()
    report = files.build_file_report(inspect_feeds(chunks).rows)
    store(files.failed_files(report), new_work_folder(spark, "failed_files"))
    return report


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize files scanned, rows loaded, all columns and failed files; also save it as JSON."""
    summary = checkpointed(
        files.ingest_summary(files.inspect_chunks(_load_chunks(spark, data_dir)))
    )
    path = f"{new_work_folder(spark, 'reports')}/ingest_summary.json"
    storage.write_json(spark, path, summary.first().asDict())
    return summary


def tag_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region, day and business date parsed from each feed file's path."""
    return files.tag_lineage(_load_chunks(spark, data_dir).select("source_file"))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header field's normalized name and a unique name that resolves collisions."""
    return layouts.explode_header_fields(
        files.read_headers(_load_chunks(spark, data_dir))
    )


def merge_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coalesced value of each row's duplicate columns, such as file and path region."""
    return layouts.find_column_collisions(
        files.extract_readable_bodies(_load_chunks(spark, data_dir))
    )


def conform_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform rows of every known header layout to the canonical schema, without cleaning."""
    bodies = files.extract_readable_bodies(_load_chunks(spark, data_dir))
    aligned_df = layouts.align_columns_by_name(bodies, layouts.KNOWN_COLUMN_NAMES)
    return standardize(aligned_df, keep=["source_file", "row_no"])


def infer_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date cell in the feeds, parsed with the format inferred from the data."""
    return infer_dates(_load_chunks(spark, data_dir))


def compose_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full customer names, including for feeds that split them across columns."""
    names_df = names.add_full_name(
        names.add_composed_name(combined_feed(spark, data_dir))
    )
    return names_df.select("row_id", "composed_name", "full_name")


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a dry run of cleaning the combined feed."""
    combined = read_repartitioned_feed(spark, data_dir)
    return summaries.summarize_cleaning(combined, clean(combined))


def standardize_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and missing-key counts from a dry run of standardization."""
    combined = read_repartitioned_feed(spark, data_dir)
    return summaries.summarize_standardizing(combined, standardize(combined))

"""Incrementally load feed files into the master table with exactly-once semantics.

New files are first registered in an arrivals manifest, which serves as the streaming source.
Streaming the feed files directly would skip empty and hidden files, and would keep every
previously seen path in driver memory.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.runtime import run_concurrently
from duebook.sources import storage
from duebook.sources.landing import LandingFolder, Pieces
from duebook.sources.listing import FILE_SCHEMA
from duebook.sources.tables import Batch, Table
from duebook.staging.canonical import standardize
from duebook.staging.cleaning import drop_repeats, normalize_values
from duebook.staging.days import DAY_COLUMN, DayPartitioner
from duebook.staging.files import READABLE, build_file_report, tag_lineage
from duebook.staging.ingest import combine_feeds, inspect_feeds
from duebook.staging.layouts import ORIGIN_COLUMNS
from duebook.streaming.runner import process_available_batches, read_inbox


def load_landed_files(
    spark: SparkSession, raw_folder: str, output_folder: str
) -> DataFrame:
    """Clean, standardize and load new files from ``raw_folder``, and return the master table.

    Writes two tables under ``output_folder``: ``master``, partitioned by load and day, and
    ``files``, an audit log of every file and its skip reason, if any. Each file is read only once,
    so it must be delivered atomically, for example by a rename.
    """
    landing = LandingFolder(spark, raw_folder)
    manifest_path = f"{output_folder}/arrivals"
    master_table = Table(spark, f"{output_folder}/master", partition_by=DAY_COLUMN)
    audit_table = Table(spark, f"{output_folder}/files")

    def load_batch(files_df: DataFrame, batch: Batch) -> None:
        if master_table.exists() and files_df.isEmpty():
            return
        feeds = inspect_feeds(landing.pieces(files_df))
        run_concurrently(
            spark,
            lambda: master_table.append(_build_master_rows(feeds), batch),
            partial(audit_table.append, build_file_report(feeds.rows), batch),
        )

    _register_new_files(landing, manifest_path)
    process_available_batches(
        read_inbox(spark, manifest_path, FILE_SCHEMA),
        output_folder,
        load_batch,
        cache=False,
    )
    return master_table.read()


def _register_new_files(landing: LandingFolder, manifest_path: str) -> None:
    """Append unregistered files to the manifest. An interrupted run does not lose any files."""
    spark, files_df = landing.spark, landing.files()
    if storage.exists(spark, manifest_path):
        manifest_df = spark.read.load(
            manifest_path, "parquet", FILE_SCHEMA, recursiveFileLookup="true"
        )
        files_df = files_df.join(manifest_df, "source_file", "left_anti")
    files_df.write.parquet(f"{manifest_path}/{uuid.uuid4().hex}")


def _build_master_rows(feeds: Pieces) -> DataFrame:
    partitioner = DayPartitioner(
        tag_lineage(feeds.rows.filter(f"status = '{READABLE}'")), "piece_rows"
    )
    return standardize(
        drop_repeats(normalize_values(combine_feeds(feeds)), partitioner),
        keep=ORIGIN_COLUMNS,
    )

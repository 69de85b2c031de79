"""Readers and schemas for the Parquet input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from duebook.layout import FEE_RULE_TYPES, RECORD_TYPES, to_ddl_schema
from duebook.runtime import get_parallelism, new_work_folder
from duebook.sources import storage
from duebook.sources.archive import unpack_archive

FEED_FILES_SCHEMA = "source_file string, received_at timestamp, content string"
RECORD_SCHEMA = to_ddl_schema(RECORD_TYPES)
FEE_RULE_SCHEMA = to_ddl_schema(FEE_RULE_TYPES)
FEE_SHEET_SCHEMA = to_ddl_schema(
    {"sheet_row": "bigint", **dict.fromkeys(FEE_RULE_TYPES, "string")}
)

# Above the per-core threshold, the scan already produces enough partitions. Below the per-task
# size, repartitioning is not worth the shuffle.
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 16 * 1024 * 1024
_REPARTITION_BYTES_PER_TASK = 320 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{table_name}.parquet"


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small Parquet table across cores before expensive per-row processing.

    A scan cannot split a row group, and a small file usually has only one, so a table with very
    few such files leaves most cores idle. Other tables are returned unchanged.
    """
    spark = df.sparkSession
    size_bytes = storage.size_in_bytes(spark, path)
    num_partitions = min(
        get_parallelism(spark), size_bytes // _REPARTITION_BYTES_PER_TASK
    )
    if (
        num_partitions < 2
        or size_bytes >= get_parallelism(spark) * _REPARTITION_THRESHOLD_BYTES_PER_CORE
    ):
        return df
    return (
        df.repartition(num_partitions)
        if 2 * len(df.inputFiles()) <= num_partitions
        else df
    )


def feed_files(
    spark: SparkSession, data_dir: str, archive_name: str = "feed_files"
) -> DataFrame:
    """Read a landing folder archive: one row per file, with its full content."""
    path = table_path(data_dir, archive_name)
    return repartition_if_small(
        spark.read.schema(FEED_FILES_SCHEMA).parquet(path), path
    )


def unpack_feeds(
    spark: SparkSession, data_dir: str, archive_name: str = "feed_files"
) -> str:
    """Extract the archived feed files into a new landing folder and return its path."""
    folder = new_work_folder(spark, "landing")
    unpack_archive(feed_files(spark, data_dir, archive_name), folder)
    return folder


def combined_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ingested rows. The schema depends on the feed headers."""
    return spark.read.parquet(table_path(data_dir, "combined_feed"))


def read_repartitioned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``combined_feed``, repartitioned if small, for transforms that process every value."""
    return repartition_if_small(
        combined_feed(spark, data_dir), table_path(data_dir, "combined_feed")
    )


def policy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the standardized master table."""
    return spark.read.schema(RECORD_SCHEMA).parquet(
        table_path(data_dir, "policy_records")
    )


def incoming_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read standardized records not yet in the master table. Delivery is at-least-once."""
    return spark.read.schema(RECORD_SCHEMA).parquet(
        table_path(data_dir, "incoming_records")
    )


def late_fee_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the active late fee rules."""
    return spark.read.schema(FEE_RULE_SCHEMA).parquet(
        table_path(data_dir, "late_fee_rules")
    )

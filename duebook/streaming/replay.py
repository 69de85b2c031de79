"""Replay a stored table through a streaming job in multiple deliveries, as in a backfill.

The job is restarted for each delivery, so it must resume from its checkpoint each time.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame

from duebook.runtime import new_work_folder
from duebook.sources import storage
from duebook.sources.archive import unpack_archive

NUM_DELIVERIES = 3

# A streaming job takes an inbox path and an output folder, and returns its persisted result.
Job = Callable[[str, str], DataFrame]


def replay_rows(df: DataFrame, job: Job, deliveries: int = NUM_DELIVERIES) -> DataFrame:
    """Split ``df`` round-robin into deliveries, run ``job`` on each and return the final result."""
    spark = df.sparkSession
    work_dir = new_work_folder(spark, "replay")
    deliveries_df = df.selectExpr(
        "*", f"monotonically_increasing_id() % {deliveries} AS delivery"
    )
    deliveries_df.write.partitionBy("delivery").parquet(f"{work_dir}/pending")

    partition_dirs = [
        name for name in storage.list_names(spark, f"{work_dir}/pending") if "=" in name
    ]
    if not partition_dirs:
        df.write.parquet(f"{work_dir}/inbox")
        return job(f"{work_dir}/inbox", f"{work_dir}/output")
    for name in partition_dirs:
        storage.move(spark, f"{work_dir}/pending/{name}", f"{work_dir}/inbox/{name}")
        result_df = job(f"{work_dir}/inbox", f"{work_dir}/output")
    return result_df


def replay_files(
    archive_df: DataFrame, job: Job, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay archived files in ``received_at`` order and return the job's final result."""
    work_dir = new_work_folder(archive_df.sparkSession, "replay")
    received_micros_sql = "unix_micros(received_at)"
    quantiles = ", ".join(str(index / deliveries) for index in range(1, deliveries))
    boundaries = (
        archive_df.selectExpr(
            f"percentile_approx({received_micros_sql}, array({quantiles}))"
        ).first()[0]
        or []
    )
    for lower, upper in pairwise([-(2**62), *boundaries, 2**62]):
        delivery_df = archive_df.filter(
            f"{received_micros_sql} > {lower} AND {received_micros_sql} <= {upper}"
        )
        unpack_archive(delivery_df, f"{work_dir}/raw")
        result_df = job(f"{work_dir}/raw", f"{work_dir}/output")
    return result_df

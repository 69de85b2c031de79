"""Bucketed Parquet datasets, which can be joined on the bucket key without a shuffle.

Spark only tracks bucketing metadata in its catalog, so each folder is registered as an external
table just long enough to write or open it. Dropping that table leaves the data files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.functions.sql import literal, quoted
from duebook.sources import storage


def write(df: DataFrame, folder: str, keys: Sequence[str], num_buckets: int) -> None:
    """Write a DataFrame to a new folder, with one file per bucket."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=storage.qualify_path(spark, folder)
        )


def read(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a bucketed dataset created by ``write``."""
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({', '.join(map(quoted, keys))}) INTO {num_buckets:d} BUCKETS"
            f" LOCATION {literal(storage.qualify_path(spark, folder))}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"duebook_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

"""Helpers for reading an inbox directory as a stream and processing its micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.functions.sql import aliased_columns
from duebook.sources.inputs import RECORD_SCHEMA
from duebook.sources.tables import Batch

MAX_BATCH_BYTES = 256 * 1024**3

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession, inbox: str, schema: StructType | str = RECORD_SCHEMA
) -> DataFrame:
    """Read Parquet files under ``inbox`` recursively as a streaming DataFrame."""
    return spark.readStream.schema(schema).load(
        inbox,
        "parquet",
        recursiveFileLookup="true",
        maxBytesPerTrigger=MAX_BATCH_BYTES,
        # By default, Spark ignores files more than a week older than the newest file seen.
        maxFileAge="36500d",
    )


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Deduplicate on ``keys``, emitting each key only in the first micro-batch that contains it.

    ``agg_exprs`` are aggregated over that batch's rows. Unlike ``dropDuplicates``, partial
    aggregation combines duplicates before the shuffle, so hot keys do not cause skew. Each row is
    tagged with its batch timestamp, and a key is new if its min and max timestamps are equal.
    """
    aggs = aliased_columns(
        first_seen="min(batch_time)", last_seen="max(batch_time)", **agg_exprs
    )
    return (
        stream_df.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*keys)
        .agg(*aggs)
        .filter("first_seen = last_seen")
        .selectExpr(*agg_exprs, *keys)
    )


def process_available_batches(
    stream_df: DataFrame,
    output_folder: str,
    batch_handler: Callable[[DataFrame, Batch], None],
    cache: bool = True,
) -> None:
    """Run ``batch_handler`` on each available micro-batch, checkpointing under ``output_folder``.

    If ``cache`` is set, each batch is cached and fully materialized first. Stateful streams require
    this because they must commit state even if every table already contains the batch. Stateless
    streams do not.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if cache:
                batch_df.persist().write.save(format="noop", mode="append")
            batch_handler(batch_df, Batch("stream", batch_id))
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_folder}/checkpoint")
        .trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.start()
    query.awaitTermination()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to RocksDB so state can exceed memory. Existing settings take priority."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

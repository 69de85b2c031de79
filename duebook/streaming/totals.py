"""Streaming jobs that maintain small aggregate tables. Redelivered records are counted once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.fees.pricing import filter_late_records
from duebook.functions.amounts import round_to_cents, total
from duebook.functions.dates import utc_date
from duebook.functions.fees import STANDARD_FEE, ProratedFee
from duebook.functions.sql import aliased_columns
from duebook.incremental.upsert import add_to_totals, narrowed
from duebook.runtime import run_concurrently
from duebook.sources.tables import Batch, Table
from duebook.streaming.runner import (
    process_available_batches,
    deduplicate_stream,
    read_inbox,
)


def total_late_payments(
    spark: SparkSession,
    inbox: str,
    output_folder: str,
    regions: Table,
    fee: ProratedFee = STANDARD_FEE,
) -> DataFrame:
    """Aggregate late payments by region into ``totals``, and return the average delay and fees.

    ``regions`` maps ``customer_id`` to ``region``; unmatched customers are grouped under a null
    region. The table stores exact sums, so results are independent of batch boundaries.
    """
    table = Table(spark, f"{output_folder}/totals")
    agg_exprs = {
        "late_rows": "count(*)",
        "delay_days": "sum(late_days)",
        "premium_days": total("premium_amt * late_days"),
    }

    def update_totals(batch_df: DataFrame, batch: Batch) -> None:
        customer_totals_df = batch_df.groupBy("customer_id").agg(
            *aliased_columns(**agg_exprs)
        )
        regions_df = narrowed(regions, customer_totals_df.select("customer_id"))
        enriched_df = customer_totals_df.join(regions_df, "customer_id", "left").select(
            "region", *agg_exprs
        )
        add_to_totals(table, enriched_df, ["region"], batch)

    dedup_keys = ["record_id", "customer_id", "premium_amt", "late_days"]
    process_available_batches(
        deduplicate_stream(filter_late_records(read_inbox(spark, inbox)), dedup_keys),
        output_folder,
        update_totals,
    )
    return table.read().selectExpr(
        "region",
        "late_rows",
        "delay_days / late_rows AS avg_delay_days",
        f"{fee.estimate('premium_days')} AS estimated_late_fees",
    )


def total_weekly_premiums(
    spark: SparkSession, inbox: str, output_folder: str, max_lag_days: int = 14
) -> DataFrame:
    """Aggregate premiums by region and business week into ``totals``.

    Records arriving more than ``max_lag_days`` after their business date are routed to ``too_late``
    instead. Lateness is evaluated per record; a watermark would make it depend on batch boundaries.
    Only these late records are kept in full in the state store.
    """
    totals_table = Table(spark, f"{output_folder}/totals")
    too_late_table = Table(spark, f"{output_folder}/too_late")
    is_too_late = f"datediff({utc_date('received_at')}, batch_date) > {max_lag_days}"
    records_df = read_inbox(spark, inbox).selectExpr(
        "record_id",
        "feed_region",
        "trunc(batch_date, 'WEEK') AS week_start",
        "premium_amt",
        f"IF({is_too_late}, struct(*), NULL) AS set_aside",
    )
    group_keys = ["feed_region", "week_start"]
    measures = aliased_columns(
        accepted_rows="int(set_aside IS NULL)",
        too_late_rows="int(set_aside IS NOT NULL)",
        premium=round_to_cents("IF(set_aside IS NULL, premium_amt, NULL)"),
    )

    def update_totals(batch_df: DataFrame, batch: Batch) -> None:
        too_late_df = batch_df.filter("set_aside IS NOT NULL").select("set_aside.*")
        run_concurrently(
            spark,
            partial(too_late_table.append, too_late_df, batch),
            partial(
                add_to_totals,
                totals_table,
                batch_df.select(*group_keys, *measures),
                group_keys,
                batch,
            ),
        )

    process_available_batches(
        deduplicate_stream(records_df, records_df.columns), output_folder, update_totals
    )
    return totals_table.read()

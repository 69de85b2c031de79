"""Incrementally update the regional premium report without rereading historical payments."""

from pyspark.sql import DataFrame

from duebook.functions.amounts import total
from duebook.functions.codes import reportable_region
from duebook.functions.sql import aliased_columns
from duebook.incremental.upsert import narrowed
from duebook.runtime import checkpointed
from duebook.sources.tables import Batch, Table

CUSTOMER_REGIONS_TABLE = "customer_regions"
REPORT_TABLE = "premium_by_region"


def refresh_regional_premiums(
    records: DataFrame, folder: str, batch: Batch, anew: bool = False
) -> DataFrame:
    """Merge a batch of deduplicated records into the report in ``folder`` and return the report.

    The folder also stores each customer's region, which is fixed by their first batch.
    ``added_premium`` is the latest batch's contribution. Batches already applied are skipped.
    The customer table is written first, so a run that fails between the two writes is safe to
    retry. Set ``anew`` for a full refresh, in which this batch replaces all earlier ones.
    """
    report = Table(records.sparkSession, f"{folder}/{REPORT_TABLE}")
    customers = Table(records.sparkSession, f"{folder}/{CUSTOMER_REGIONS_TABLE}")
    if report.current().holds(batch):
        return report.read()

    existing_customers = customers if customers.exists() and not anew else None
    customer_totals = checkpointed(
        _add_customer_region(_aggregate_by_customer(records), existing_customers)
    )
    write = customers.append if existing_customers else customers.replace
    write(customer_totals.filter("is_new").select("customer_id", "region"))

    amounts = customer_totals.filter("region IS NOT NULL").selectExpr(
        "region",
        "total_premium",
        "total_policy_amount",
        "total_premium AS added_premium",
    )
    if report.exists() and not anew:
        amounts = amounts.unionByName(
            report.read().drop("added_premium"), allowMissingColumns=True
        )
    sum_exprs = {
        name: total(name)
        for name in ("total_premium", "total_policy_amount", "added_premium")
    }
    report.replace(amounts.groupBy("region").agg(*aliased_columns(**sum_exprs)), batch)
    return report.read()


def _aggregate_by_customer(records: DataFrame) -> DataFrame:
    measures = aliased_columns(
        first_region=f"min_by({reportable_region()}, record_id)",
        total_premium=total("premium_amt"),
        total_policy_amount=total("total_policy_amt"),
    )
    return (
        records.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(*measures)
    )


def _add_customer_region(
    customer_totals: DataFrame, customers: Table | None
) -> DataFrame:
    """Add ``region``: the stored value (even if null), or ``first_region`` for new customers."""
    if customers is None:
        return customer_totals.selectExpr(
            "*", "true AS is_new", "first_region AS region"
        )
    stored_regions = narrowed(customers, customer_totals.select("customer_id"))
    region_lookup = stored_regions.selectExpr("customer_id", "struct(region) AS home")
    return customer_totals.join(region_lookup, "customer_id", "left").selectExpr(
        "*",
        "home IS NULL AS is_new",
        "IF(home IS NULL, first_region, home.region) AS region",
    )

"""Extend the address dimension while preserving the surrogate keys that fact tables reference."""

from pyspark.sql import DataFrame

from duebook.incremental.upsert import narrowed
from duebook.layout import ADDRESS_COLUMNS
from duebook.sources.tables import Table
from duebook.warehouse.star import first_seen_addresses, number_addresses


def extend_addresses(records: DataFrame, folder: str) -> DataFrame:
    """Append new addresses to the dimension, assigning the next consecutive surrogate keys.

    Returns the stored dimension, with ``is_new`` flagging the rows added by this call.
    """
    table = Table(records.sparkSession, folder)
    addresses = first_seen_addresses(records)
    max_address_id = 0
    if table.exists():
        existing_addresses = narrowed(table, addresses.select(*ADDRESS_COLUMNS))
        addresses = addresses.join(
            existing_addresses, list(ADDRESS_COLUMNS), "left_anti"
        )
        max_address_id = (
            table.read().selectExpr("coalesce(max(address_id), 0)").first()[0]
        )
    table.append(number_addresses(addresses, start=max_address_id + 1))
    return table.read().selectExpr("*", f"address_id > {max_address_id} AS is_new")

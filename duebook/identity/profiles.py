"""Build one profile per person by merging the records of all their customer IDs."""

from pyspark.sql import DataFrame

from duebook.functions.sql import aliased_columns, struct_of
from duebook.functions.text import is_filled
from duebook.identity.clusters import KNOWN_DOB
from duebook.layout import ADDRESS_COLUMNS, PERSON_COLUMNS
from duebook.records import RECENCY_ORDER

# Attribute -> (value expression, validity predicate). All address fields come from the same record.
_PROFILE_ATTRIBUTES = {
    **{name: (name, is_filled(name)) for name in PERSON_COLUMNS},
    "dob": ("dob", f"{KNOWN_DOB} IS NOT NULL"),
    "address": (
        struct_of(ADDRESS_COLUMNS),
        " AND ".join(map(is_filled, ADDRESS_COLUMNS)),
    ),
}


def merge_profiles(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the latest known value of each attribute for every cluster of customer IDs.

    ``clusters`` maps each ``customer_id`` to a ``cluster_id``. Missing values in later records do
    not overwrite earlier values. Records are pre-aggregated by ID, so the join is one-to-one.
    """
    customer_aggs = {
        name: f"max(IF({is_known}, {struct_of([*RECENCY_ORDER, f'{value} AS value'])}, NULL))"
        for name, (value, is_known) in _PROFILE_ATTRIBUTES.items()
    }
    cluster_aggs = {name: f"max({name}).value" for name in _PROFILE_ATTRIBUTES}
    return (
        records.groupBy("customer_id")
        .agg(*aliased_columns(records="count(*)", **customer_aggs))
        .join(clusters, "customer_id")
        .groupBy("cluster_id")
        .agg(
            *aliased_columns(
                customer_ids="count(*)", records="sum(records)", **cluster_aggs
            )
        )
        .selectExpr("* EXCEPT (address)", "address.*")
    )

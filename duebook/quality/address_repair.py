"""Impute missing address fields from other records with the same postal code.

A single null address field excludes a customer from every regional report, so repairing the
master improves report coverage. Existing values are never overwritten.
"""

from pyspark.sql import DataFrame

from duebook.functions.sql import matching_labels, aliased_columns, struct_of
from duebook.functions.text import is_filled
from duebook.operators.joins import salted_join

LOCATION_COLUMNS = ("region", "state_or_province", "city")

_IS_MISSING = {name: f"({is_filled(name)}) IS NOT TRUE" for name in LOCATION_COLUMNS}


def find_majority_locations(df: DataFrame, min_records: int = 3) -> DataFrame:
    """Return the majority location (``place``) among each postal code's complete records.

    A location needs at least ``min_records`` records and an absolute majority. Placeholder codes
    such as 00000 appear across many locations, so they have no majority.
    """
    complete_df = df.filter(
        " AND ".join(map(is_filled, [*LOCATION_COLUMNS, "postal_code"]))
    )
    return (
        complete_df.groupBy(
            "postal_code", *aliased_columns(place=struct_of(LOCATION_COLUMNS))
        )
        .agg(*aliased_columns(votes="count(*)"))
        .groupBy("postal_code")
        .agg(
            *aliased_columns(
                place="max_by(place, votes)", most="max(votes)", all_votes="sum(votes)"
            )
        )
        .filter(f"most >= {min_records:d} AND 2 * most > all_votes")
        .select("postal_code", "place")
    )


def find_address_repairs(df: DataFrame, min_records: int = 3) -> DataFrame:
    """Return the imputed location and ``filled_columns`` for each repairable record.

    A record is repaired only if its populated fields match its postal code's majority location.
    """
    has_missing_fields = " OR ".join(_IS_MISSING.values())
    matches_majority = " AND ".join(
        f"({is_missing} OR {name} = place.{name})"
        for name, is_missing in _IS_MISSING.items()
    )
    incomplete_df = df.filter(has_missing_fields).filter(is_filled("postal_code"))
    locations_df = find_majority_locations(df, min_records)
    return (
        salted_join(
            incomplete_df, locations_df, ["postal_code"], ["record_id"], how="inner"
        )
        .filter(matches_majority)
        .selectExpr(
            "record_id",
            "postal_code",
            "place.*",
            f"{matching_labels(_IS_MISSING)} AS filled_columns",
        )
    )

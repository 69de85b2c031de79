"""Cluster customer IDs that are transitively linked by exact name and birth date matches."""

from pyspark.sql import DataFrame

from duebook.functions.sql import aliased_columns
from duebook.operators.components import connected_components, link_to_min_node
from duebook.operators.joins import hot_among, salted_join
from duebook.runtime import checkpointed

# Lowercase the name, collapse whitespace and strip one leading title.
NORMALIZED_NAME = r"""regexp_replace(
    trim(regexp_replace(lower(customer_name), r'(?U)\s+', ' ')),
    r'^(?:mr|mrs|ms|dr)\.?(?: |\z)',
    '')"""

# Offices use 1900-01-01 as a sentinel for an unknown birth date.
KNOWN_DOB = "nullif(dob, DATE'1900-01-01')"


def build_identity_clusters(records: DataFrame) -> DataFrame:
    """Return each customer's cluster ID (the cluster's minimum customer ID) and cluster size.

    The match key combines a name of at least two words with a known birth date. An ID has the
    match keys of all its records, so a name change can link several IDs transitively.
    """
    match_key_expr = "IF(contains(name, ' '), concat(dob, ' ', name), NULL)"
    match_keys = checkpointed(
        records.filter("customer_id IS NOT NULL")
        .select("customer_id", "customer_name", "dob")
        .distinct()
        .selectExpr("customer_id", f"{NORMALIZED_NAME} AS name", f"{KNOWN_DOB} AS dob")
        .selectExpr("customer_id", f"{match_key_expr} AS mark")
    )
    edges = link_to_min_node(match_keys.dropna(), "mark", "customer_id").select(
        "customer_id", "lowest"
    )
    components = connected_components(edges).toDF("customer_id", "cluster_id")
    member_counts = components.groupBy("cluster_id").agg(
        *aliased_columns(others="count(*)")
    )

    assignments = (
        match_keys.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .selectExpr("customer_id", "coalesce(cluster_id, customer_id) AS cluster_id")
    )
    hot_keys = hot_among(member_counts, ["cluster_id"], "others")
    return salted_join(
        assignments, member_counts, ["cluster_id"], ["customer_id"], hot=hot_keys
    ).selectExpr("customer_id", "cluster_id", "1 + coalesce(others, 0) AS cluster_size")

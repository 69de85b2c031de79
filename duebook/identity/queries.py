"""Entity resolution queries over the master table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from duebook.identity.clusters import build_identity_clusters
from duebook.identity.matching import suggest_matches
from duebook.identity.profiles import merge_profiles
from duebook.sources.inputs import policy_records


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that are transitively linked by a shared name and birth date."""
    return build_identity_clusters(policy_records(spark, data_dir))


def match_customers_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers, allowing for typos, name changes and wrong birth dates."""
    return suggest_matches(policy_records(spark, data_dir))


def merge_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person with the latest known name, attributes and address across their IDs."""
    records = policy_records(spark, data_dir)
    return merge_profiles(records, build_identity_clusters(records))

"""Customer change history and rankings by premium paid."""

from pyspark.sql import DataFrame

from duebook.functions.amounts import total
from duebook.functions.codes import is_valid_policy_type
from duebook.functions.sql import aliased_columns, struct_of
from duebook.functions.text import is_filled
from duebook.operators.picks import last_per_key
from duebook.records import RECENCY_ORDER, holdings, get_home_regions

TRACKED_COLUMNS = (
    "customer_segment",
    "marital_status",
    "region",
    "state_or_province",
    "city",
    "postal_code",
)

_FEED_DAY_WINDOW = "OVER (PARTITION BY customer_id ORDER BY feed_day)"


def _get_daily_states(records: DataFrame, state_expr: str) -> DataFrame:
    """Return each customer's latest state per feed day, along with their previous day's state."""
    daily_key = ["customer_id", "feed_day"]
    daily_df = last_per_key(
        records.dropna(subset=daily_key),
        daily_key,
        "record_id",
        [f"{state_expr} AS state"],
    )
    return daily_df.selectExpr(
        "*",
        f"lag(state) {_FEED_DAY_WINDOW} AS previous_state",
        f"lag(feed_day) {_FEED_DAY_WINDOW} AS previous_day",
    )


def build_customer_scd2(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 customer dimension that versions ``TRACKED_COLUMNS`` by feed day.

    ``valid_to_day`` is exclusive, and null for the current version.
    """
    return (
        _get_daily_states(records, struct_of(TRACKED_COLUMNS))
        .filter("NOT state <=> previous_state")
        .selectExpr(
            "customer_id",
            f"row_number() {_FEED_DAY_WINDOW} AS version",
            "state.*",
            "feed_day AS valid_from_day",
            f"lead(feed_day) {_FEED_DAY_WINDOW} AS valid_to_day",
        )
        .selectExpr("*", "valid_to_day IS NULL AS is_current")
    )


def detect_marital_status_changes(records: DataFrame) -> DataFrame:
    """Return each feed day on which a customer's marital status changed, ignoring case."""
    return (
        _get_daily_states(
            records.filter(is_filled("marital_status")), "lower(trim(marital_status))"
        )
        .filter("state != previous_state")
        .selectExpr(
            "customer_id",
            "feed_day",
            "previous_day",
            "previous_state AS old_status",
            "state AS new_status",
        )
    )


def count_policy_type_transitions(records: DataFrame) -> DataFrame:
    """Count policy type transitions between each customer's consecutive holdings.

    A group customer may hold any number of policies, so consecutive pairs are found in two steps:
    within each start date, and between the last holding of one date and the first of the next.
    """
    valid_df = records.filter(
        f"policy_start_dt IS NOT NULL AND {is_valid_policy_type()}"
    )
    holdings_df = holdings(valid_df, ["policy_type", "policy_start_dt AS start"])

    same_day_window = "OVER (PARTITION BY customer_id, start ORDER BY policy_id)"
    same_day_pairs_df = holdings_df.selectExpr(
        "customer_id",
        f"lag(policy_type) {same_day_window} AS from_type",
        "policy_type AS to_type",
        "0 AS gap",
    )
    cross_day_window = "OVER (PARTITION BY customer_id ORDER BY start)"
    first_last_aggs = aliased_columns(
        opens="min_by(policy_type, policy_id)", closes="max_by(policy_type, policy_id)"
    )
    cross_day_pairs_df = (
        holdings_df.groupBy("customer_id", "start")
        .agg(*first_last_aggs)
        .selectExpr(
            "customer_id",
            f"lag(closes) {cross_day_window} AS from_type",
            "opens AS to_type",
            f"datediff(start, lag(start) {cross_day_window}) AS gap",
        )
    )
    measures = aliased_columns(
        switches="count(*)",
        customers="count(DISTINCT customer_id)",
        avg_gap_days="avg(gap)",
    )
    return (
        same_day_pairs_df.unionByName(cross_day_pairs_df)
        .filter("from_type != to_type")
        .groupBy("from_type", "to_type")
        .agg(*measures)
    )


def split_premiums_by_record_region(records: DataFrame) -> DataFrame:
    """Break down the premium reported for each home region by the region on each record."""
    home_regions_df = (
        get_home_regions(records).dropna().withColumnRenamed("region", "first_region")
    )
    record_region = aliased_columns(
        record_region=f"IF({is_filled('region')}, region, NULL)"
    )
    return (
        records.groupBy("customer_id", *record_region)
        .agg(*aliased_columns(records="count(*)", premium="sum(premium_amt)"))
        .join(home_regions_df, "customer_id")
        .groupBy("first_region", "record_region")
        .agg(
            *aliased_columns(
                row_count="sum(records)", customers="count(*)", premium=total("premium")
            )
        )
    )


def rank_top_customers_by_region(records: DataFrame, limit: int = 10) -> DataFrame:
    """Rank each region's customers by the sum of their policies' latest paid-to-date amounts.

    Each task keeps only its local top ``limit`` rows per region before the ranking shuffle.
    """
    latest_df = holdings(
        records.filter("premium_amt_paid_tilldate IS NOT NULL"),
        ["premium_amt_paid_tilldate", "region", "customer_name", *RECENCY_ORDER],
    )
    customer_aggs = aliased_columns(
        latest=f"max_by(struct(region, customer_name), {struct_of(RECENCY_ORDER)})",
        policies="count(*)",
        paid_to_date=total("premium_amt_paid_tilldate"),
    )
    rank_expr = "row_number() OVER (PARTITION BY region ORDER BY paid_to_date DESC, customer_id)"
    return (
        latest_df.groupBy("customer_id")
        .agg(*customer_aggs)
        .selectExpr("*", "latest.*")
        .filter(is_filled("region"))
        .selectExpr("*", f"{rank_expr} AS position")
        .filter(f"position <= {limit}")
        .select(
            "region",
            "position",
            "customer_id",
            "customer_name",
            "policies",
            "paid_to_date",
        )
    )

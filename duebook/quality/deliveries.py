"""Audits of the offices' feed deliveries: schema drift, timeliness and change volume."""

from pyspark.sql import DataFrame

from duebook.functions.dates import utc_date
from duebook.functions.sql import aliased_columns, struct_of
from duebook.layout import CANONICAL_COLUMNS, INSTALLMENT_KEY
from duebook.operators.picks import last_per_key
from duebook.runtime import checkpointed


def summarize_header_layouts(headers_df: DataFrame) -> DataFrame:
    """List each distinct ``header``, its first arrival and its drift from the most common one."""
    layouts_df = checkpointed(
        headers_df.groupBy("header").agg(
            *aliased_columns(
                first_file="min_by(source_file, struct(received_at, source_file))",
                first_received_at="min(received_at)",
                files="count(*)",
            )
        )
    )
    most_common_header = layouts_df.selectExpr(
        "min_by(header, struct(-files, first_file))"
    ).scalar()
    return layouts_df.withColumn("usual", most_common_header).selectExpr(
        "first_file",
        "first_received_at",
        "header",
        "files",
        "sort_array(array_except(header, usual)) AS added_columns",
        "sort_array(array_except(usual, header)) AS missing_columns",
    )


def build_delivery_calendar(df: DataFrame) -> DataFrame:
    """Report whether each region's feed arrived on each feed day, and whether it was on time.

    A feed is expected from every region on each day that any region sent one. The array of those
    days is bounded by the date range, so it is safe to explode once per region.
    """
    dated_df = df.filter("feed_day IS NOT NULL")
    lag = f"datediff({utc_date('received_at')}, batch_date)"
    file_measures = aliased_columns(
        records="count(*)",
        known=f"count({lag})",
        late=f"count_if({lag} > 0)",
        lag=f"max({lag})",
    )
    delivered_df = dated_df.groupBy("feed_region", "feed_day", "source_file").agg(
        *file_measures
    )
    feed_days = (
        dated_df.select("feed_day")
        .distinct()
        .selectExpr("collect_list(feed_day)")
        .scalar()
    )
    expected_df = (
        dated_df.select("feed_region")
        .distinct()
        .withColumn("days", feed_days)
        .selectExpr(
            "feed_region", "explode(days) AS feed_day", "0 AS records", "0 AS late"
        )
    )
    status = """CASE
        WHEN sum(records) = 0 THEN 'missing'
        WHEN sum(known) = 0 THEN 'undated'
        WHEN sum(late) = sum(known) THEN 'late'
        WHEN sum(late) > 0 THEN 'partly_late'
        ELSE 'on_time' END"""
    measures = aliased_columns(
        files="count(source_file)",
        row_count="sum(records)",
        late_rows="sum(late)",
        max_lag_days="max(lag)",
        status=status,
    )
    return (
        delivered_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("feed_region", "feed_day")
        .agg(*measures)
    )


def count_feed_changes(df: DataFrame) -> DataFrame:
    """Count the new, changed and unchanged installments in each daily feed.

    Each installment is compared with its most recent version from an earlier day. Records are
    reduced to a SHA-256 digest before the shuffle and deduplicated per day before the window.
    """
    daily_key = [*INSTALLMENT_KEY, "feed_day"]
    digests_df = df.dropna(subset=daily_key).selectExpr(
        *daily_key,
        "record_id",
        "feed_region",
        f"unhex(sha2(to_json({struct_of(CANONICAL_COLUMNS)}), 256)) AS digest",
    )
    prev_digest = f"lag(digest) OVER (PARTITION BY {', '.join(INSTALLMENT_KEY)} ORDER BY feed_day)"
    counts = aliased_columns(
        new_rows="count_if(earlier IS NULL)",
        changed_rows="count_if(digest != earlier)",
        repeated_rows="count_if(digest = earlier)",
    )
    return (
        last_per_key(digests_df, daily_key, "record_id", ["feed_region", "digest"])
        .selectExpr("*", f"{prev_digest} AS earlier")
        .groupBy("feed_day", "feed_region")
        .agg(*counts)
    )

"""Row reconciliation across the combined, cleaned and standardized tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from duebook.errors import IntegrityError
from duebook.functions.amounts import total
from duebook.functions.sql import aliased_columns, quoted, struct_of
from duebook.functions.text import unless_placeholder
from duebook.staging.canonical import MISSING_KEY_COUNTS
from duebook.staging.cleaning import POSITION_COLUMNS, add_days_delay, normalize_values


def count_stage_rows(
    combined_df: DataFrame, cleaned_df: DataFrame, standardized_df: DataFrame
) -> DataFrame:
    """Return stage row counts, missing key counts and the premium total per ``detected_day``."""
    stage_dfs = (
        combined_df.selectExpr(
            f"{unless_placeholder('detected_day')} AS detected_day",
            "'combined' AS stage",
        ),
        cleaned_df.selectExpr("detected_day", "'cleaned' AS stage"),
        standardized_df.selectExpr(
            "detected_day",
            "'standardized' AS stage",
            "customer_id",
            "policy_id",
            "premium_amt",
        ),
    )
    measures = aliased_columns(
        input_rows="count_if(stage = 'combined')",
        cleaned_rows="count_if(stage = 'cleaned')",
        duplicates_dropped="count_if(stage = 'combined') - count_if(stage = 'cleaned')",
        standardized_rows="count_if(stage = 'standardized')",
        **{
            name: f"{count_expr} FILTER (WHERE stage = 'standardized')"
            for name, count_expr in MISSING_KEY_COUNTS.items()
        },
        premium_total=total("premium_amt"),
    )
    all_stages_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_dfs
    )
    return all_stages_df.groupBy("detected_day").agg(*measures)


def validate_stage_counts(counts_df: DataFrame) -> None:
    """Raise ``IntegrityError`` if any day's counts from ``count_stage_rows`` do not reconcile.

    Cleaning may drop duplicates but must keep at least one row per day. Standardization must
    preserve the row count.
    """
    mismatch = counts_df.filter(
        "cleaned_rows NOT BETWEEN 1 AND input_rows OR standardized_rows != cleaned_rows"
    ).first()
    if mismatch:
        raise IntegrityError(f"rows are unaccounted for: {mismatch.asDict()}")


def validate_cleaned_rows(
    combined_df: DataFrame, cleaned_df: DataFrame, date_formats: Sequence[str]
) -> None:
    """Raise ``IntegrityError`` if cleaning added rows or dropped anything other than duplicates.

    Every combined row must match a cleaned row from the same source file. Only a digest of each
    row's normalized values is shuffled.
    """
    normalized_df = add_days_delay(normalize_values(combined_df, date_formats))
    content = struct_of(
        quoted(name) for name in normalized_df.columns if name not in POSITION_COLUMNS
    )
    position = next(
        (name for name in POSITION_COLUMNS if name in normalized_df.columns), "0"
    )
    input_digests_df, cleaned_digests_df = (
        df.selectExpr(
            f"unhex(md5(to_json({content}))) AS digest", f"{position} AS at", is_cleaned
        )
        for df, is_cleaned in [
            (normalized_df, "false AS is_kept"),
            (cleaned_df, "true"),
        ]
    )
    counts = aliased_columns(
        sent="count_if(NOT is_kept)", kept="count_if(is_kept)", first="min(at)"
    )
    mismatches_df = (
        input_digests_df.union(cleaned_digests_df)
        .groupBy("digest")
        .agg(*counts)
        .filter("kept NOT BETWEEN 1 AND sent")
    )
    if mismatch := mismatches_df.first():
        raise IntegrityError(
            f"rows are unaccounted for: row {mismatch.first} came {mismatch.sent} times,"
            f" and cleaning kept {mismatch.kept}"
        )

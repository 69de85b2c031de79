"""Cleaning: parse dates and amounts, normalize text, deduplicate per file and derive columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from duebook.functions import dates
from duebook.functions.sql import literal, aliased_columns, quoted
from duebook.functions.text import title_cased, trimmed, unless_placeholder
from duebook.layout import AMOUNT_COLUMNS
from duebook.staging import columns
from duebook.staging.days import DayPartitioner

# Columns to parse as dates, parse as numbers and convert to title case, respectively.
CLEANED_DATE_COLUMNS = (
    "policy_start_dt",
    "policy_end_dt",
    "payment_date",
    "next_premium_dt",
    "actual_premium_paid_dt",
    "dob",
    "effective_start_dt",
    "effective_end_dt",
)
CLEANED_NUMERIC_COLUMNS = (*AMOUNT_COLUMNS, "days_delay")
CAPITALISED_COLUMNS = (
    "country",
    "region",
    "state",
    "city",
    "policy_type",
    "marital_status",
    "postal_code",
    "customer_name",
    "customer_first_name",
    "customer_last_name",
)

# The columns that make up the row hash, in order.
ROW_HASH_COLUMNS = (
    "customer_id",
    "policy_id",
    "policy_type",
    "payment_date",
    "premium_amt",
    "region",
    "next_premium_dt",
    "actual_premium_paid_dt",
)

# Row position columns. Rows that differ only in these are duplicates.
POSITION_COLUMNS = ("row_id", "row_no")

DERIVED_COLUMNS = ("age_at_policy_start", "days_delay", "row_hash")

# In a multi-file table, the comma-separated ``ROW_HASH_COLUMNS`` missing from a row's source file.
ABSENT_COLUMN = "absent_columns"

# Cannot collide with a feed column, because normalized names contain no spaces.
_TASK_COLUMN = quoted("dealt to")


def clean(
    combined: DataFrame,
    date_formats: Sequence[str] = dates.FEED_DATE_FORMATS,
    tasks: DayPartitioner | None = None,
) -> DataFrame:
    """Clean a combined feed, using whichever known columns each file has.

    Deduplication is the only shuffle; the derived columns are added after it.
    ``source_file`` is part of the deduplication key, so duplicates across files are kept.
    """
    return (
        drop_repeats(normalize_values(combined, date_formats), tasks)
        .transform(add_age_at_policy_start)
        .transform(add_days_delay)
        .transform(add_row_hash)
    )


def normalize_values(
    combined: DataFrame, date_formats: Sequence[str] = dates.FEED_DATE_FORMATS
) -> DataFrame:
    """Parse and normalize a combined feed's values, dropping those that cleaning recomputes."""
    merged_df = columns.merge_duplicate_columns(columns.normalize_headers(combined))
    if (
        "next_premium_dt" in merged_df.columns
        and ABSENT_COLUMN not in merged_df.columns
    ):
        merged_df = merged_df.drop("days_delay")
    elif {"next_premium_dt", "days_delay"} <= set(merged_df.columns):
        source_delay = (
            f"IF({_file_has_column(merged_df, 'next_premium_dt')}, NULL, days_delay)"
        )
        merged_df = merged_df.withColumn("days_delay", expr(source_delay))
    text_columns = set(merged_df.columns) - {
        *CLEANED_DATE_COLUMNS,
        *CLEANED_NUMERIC_COLUMNS,
        *CAPITALISED_COLUMNS,
    }
    return (
        merged_df.drop("age_at_policy_start", "row_hash")
        .transform(columns.parse_dates, CLEANED_DATE_COLUMNS, date_formats)
        .transform(columns.parse_amounts, CLEANED_NUMERIC_COLUMNS)
        .transform(
            columns.rewrite_text,
            CAPITALISED_COLUMNS,
            trimmed,
            unless_placeholder,
            title_cased,
        )
        .transform(columns.nullify, text_columns)
    )


def drop_repeats(rows: DataFrame, tasks: DayPartitioner | None = None) -> DataFrame:
    """Deduplicate on all non-position columns, keeping the first row; nulls compare equal.

    With ``tasks``, the deduplication shuffle also clusters the rows by day.
    """
    position_aggs = {
        name: f"min({name})" for name in POSITION_COLUMNS if name in rows.columns
    }
    keys = [quoted(name) for name in rows.columns if name not in position_aggs]
    partitioned_df = rows
    if tasks:
        partitioned_df = rows.selectExpr(
            "*", f"{tasks.task_of(keys)} AS {_TASK_COLUMN}"
        )
        keys = [*keys, _TASK_COLUMN]
        partitioned_df = partitioned_df.repartitionById(tasks.count, col(_TASK_COLUMN))
    deduped_df = (
        partitioned_df.groupBy(*keys).agg(*aliased_columns(**position_aggs))
        if position_aggs
        else partitioned_df.distinct()
    )
    return deduped_df.selectExpr(*map(quoted, rows.columns))


def add_age_at_policy_start(rows: DataFrame) -> DataFrame:
    """Add the customer's age at policy start in 365-day years; null if either date is missing."""
    has_dates = {"dob", "policy_start_dt"} <= set(rows.columns)
    age = dates.age_in_years() if has_dates else "CAST(NULL AS INT)"
    return rows.withColumn("age_at_policy_start", expr(age))


def add_days_delay(rows: DataFrame) -> DataFrame:
    """Add the signed number of days from due date to payment.

    A file without a paid-date column falls back to ``payment_date``. A file without a due-date
    column keeps its source ``days_delay``, if any.
    """
    delay = "days_delay" if "days_delay" in rows.columns else "NULL"
    if "next_premium_dt" in rows.columns:
        paid_date = "NULL"
        for name in ("payment_date", "actual_premium_paid_dt"):
            if name in rows.columns:
                paid_date = f"IF({_file_has_column(rows, name)}, {name}, {paid_date})"
        delay = f"IF({_file_has_column(rows, 'next_premium_dt')}, {dates.days_delay(paid=paid_date)}, {delay})"
    return rows.withColumn("days_delay", expr(f"try_cast({delay} AS INT)"))


def hash_columns(names: Sequence[str]) -> list[str]:
    """Return the ``ROW_HASH_COLUMNS`` present in ``names``, falling back to all data columns."""
    data_columns = [
        name for name in names if name not in (*POSITION_COLUMNS, *DERIVED_COLUMNS)
    ]
    return [name for name in ROW_HASH_COLUMNS if name in names] or data_columns


def add_row_hash(rows: DataFrame) -> DataFrame:
    """Add the MD5 of the ``hash_columns`` in the row's file, joined by ``||`` with nulls as ''."""
    hash_inputs = (
        f"IF({_file_has_column(rows, name)}, coalesce(CAST({quoted(name)} AS STRING), ''), NULL)"
        for name in hash_columns(rows.columns)
    )
    return rows.withColumn(
        "row_hash", expr(f"md5(concat_ws('||', {', '.join(hash_inputs)}))")
    )


def _file_has_column(rows: DataFrame, name: str) -> str:
    """Return a SQL predicate for whether a row's source file has the given column."""
    if ABSENT_COLUMN not in rows.columns:
        return "true"
    return f"find_in_set({literal(name)}, coalesce({ABSENT_COLUMN}, '')) = 0"

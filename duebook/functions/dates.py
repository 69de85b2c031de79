"""Date parsing, date keys and payment delay calculations."""

import re
from collections.abc import Sequence

from duebook.functions.sql import literal

FEED_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")

_MICROSECONDS_PER_DAY = 86_400_000_000

# Pivot year: two-digit years map to the 100-year window starting here.
CENTURY_START = 1969

# Regex for each supported date format token. Year 0000 is invalid.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    **dict.fromkeys(["yy", "MM", "dd", "HH", "mm", "ss"], "[0-9]{2}"),
    **dict.fromkeys(["M", "d", "H"], "[0-9]{1,2}"),
    "'T'": "T",
}


def _date_format_to_regex(date_format: str) -> str:
    tokens = [match[0] for match in re.finditer(r"'T'|([A-Za-z])\1*|.", date_format)]
    if any(token.isalpha() and token not in _FIELD_PATTERNS for token in tokens):
        raise ValueError(
            f"{date_format!r} may only hold {', '.join(_FIELD_PATTERNS)}, separated"
        )
    return (
        "^"
        + "".join(_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens)
        + r"\z"
    )


def parsed_date(text: str, formats: Sequence[str] = FEED_DATE_FORMATS) -> str:
    """Parse trimmed text using the first matching format; null if it is not a valid date.

    A regex check runs first because Spark's parser also accepts signs and extra digits.
    """

    def build_when_clause(date_format: str) -> str:
        date = f"try_to_date({text}, {literal(date_format)})"
        if "yyyy" not in date_format:
            date = f"add_months({date}, IF(year({date}) < {CENTURY_START + 100}, 0, -1200))"
        return f"WHEN {text} RLIKE {literal(_date_format_to_regex(date_format))} THEN {date}"

    return f"CASE {' '.join(map(build_when_clause, formats))} END"


def date_key(date: str) -> str:
    """Convert a date to a yyyyMMdd integer key."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def month_from_key(key: str) -> str:
    """Extract the month (1 to 12) from a yyyyMMdd integer key."""
    return f"CAST({key} DIV 100 % 100 AS INT)"


def date_from_key(key: str) -> str:
    """Convert a yyyyMMdd integer key to a date."""
    return f"make_date({key} DIV 10000, {month_from_key(key)}, {key} % 100)"


def month_key(date: str) -> str:
    """Convert a date to a yyyyMM integer key."""
    return f"(year({date}) * 100 + month({date}))"


def month_start(date: str) -> str:
    """Return the first day of a date's month."""
    return f"trunc({date}, 'MONTH')"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    midnight_micros = f"{micros} - pmod({micros}, {_MICROSECONDS_PER_DAY})"
    return f"date_from_unix_date(({midnight_micros}) DIV {_MICROSECONDS_PER_DAY})"


def within_months(date: str, start: str, months: int = 12) -> str:
    """Check whether a date is in the half-open interval ``[start, start + months)``."""
    return f"({date} >= {start} AND {date} < add_months({start}, {months}))"


def days_delay(
    due: str = "next_premium_dt", paid: str = "actual_premium_paid_dt"
) -> str:
    """Return the signed number of days from due date to payment; null if either date is null."""
    return f"datediff({paid}, {due})"


def late_days(
    due: str = "next_premium_dt", paid: str = "actual_premium_paid_dt"
) -> str:
    """Return the number of days late: 0 for an early payment, null if either date is null."""
    return f"IF({paid} < {due}, 0, {days_delay(due, paid)})"


def calendar_month_diff(start: str, end: str) -> str:
    """Return the signed difference in calendar months, ignoring the day of the month."""
    return f"(12 * (year({end}) - year({start})) + month({end}) - month({start}))"


def months_late(
    due: str = "next_premium_dt", paid: str = "actual_premium_paid_dt"
) -> str:
    """Return the number of full calendar months late; 31 January to 29 February counts as 0."""
    partial_month = f"IF(day({paid}) < day({due}), 1, 0)"
    return f"IF({paid} < {due}, 0, {calendar_month_diff(due, paid)} - {partial_month})"


def age_in_years(birth_date: str = "dob", on: str = "policy_start_dt") -> str:
    """Return the number of full 365-day years between two dates; may differ from calendar age."""
    return f"CAST(floor(datediff({on}, {birth_date}) / 365) AS INT)"

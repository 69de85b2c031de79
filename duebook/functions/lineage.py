"""Extract the region, day and business date from a feed file's path."""

from duebook.functions.sql import literal

UNKNOWN_DAY = "unknown"

# The offices' folder and file naming conventions. Case-insensitive; the first match is used.
REGION_PATTERN = "Insurance_details_US_([A-Za-z]+)_day"
DAY_PATTERN = "day[ _-]?([0-9]+)"
BATCH_DATE_PATTERN = "([0-9]{4}[-_][0-9]{2}[-_][0-9]{2})"


def _extract_match(text: str, pattern: str) -> str:
    return f"nullif(regexp_extract({text}, {literal('(?i)' + pattern)}, 1), '')"


def _basename(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def _folder(path: str) -> str:
    return f"regexp_extract({path}, '(?s)^(.*)/', 1)"


def path_region(path: str, pattern: str = REGION_PATTERN) -> str:
    """Extract the region verbatim from the parent folder name, falling back to the whole name."""
    parent_name = _basename(_folder(path))
    return f"coalesce({_extract_match(parent_name, pattern)}, {parent_name})"


def path_day(path: str) -> str:
    """Extract the day number from the file name, falling back to the folder path, then ``unknown``.

    The number is returned as a string without leading zeros.
    """
    file_day = _extract_match(_basename(path), DAY_PATTERN)
    folder_day = _extract_match(_folder(path), DAY_PATTERN)
    return f"regexp_replace(coalesce({file_day}, {folder_day}, '{UNKNOWN_DAY}'), '^0+(?=.)', '')"


def path_batch_date(path: str) -> str:
    """Extract the date from the file name as an unvalidated, hyphenated string; null if absent."""
    return f"replace({_extract_match(_basename(path), BATCH_DATE_PATTERN)}, '_', '-')"


def day_sort_keys(day: str) -> list[str]:
    """Return sort keys that order day labels numerically, with ``unknown`` last."""
    return [f"{day} = '{UNKNOWN_DAY}'", f"length({day})", day]

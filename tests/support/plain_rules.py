"""Pure-Python reference for the staging rules, processing one character or row at a time."""

import datetime
import decimal
import hashlib
import re
from itertools import groupby

from tests.support.feed_terms import (
    ALIASES,
    AMOUNT_COLUMNS,
    TITLE_CASE_COLUMNS,
    DATE_COLUMNS,
    HASH_COLUMNS,
    MISSING_MARKERS,
)


def split_csv(text):
    """Return CSV rows as lists of fields, and whether the text has an unclosed quote."""
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    rows, row, state = [], None, "start"
    for token in re.findall(r"\r\n|.", text, re.S):
        if state != "quoted" and token in ("\n", "\r\n"):
            row, state = None, "start"
            continue
        if row is None:
            rows.append(row := [""])
        if state == "quoted":
            state = "closed" if token == '"' else state
            row[-1] += token.replace('"', "")
        elif token == '"' and state != "plain":
            row[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif token == ",":
            row.append("")
            state = "start"
        else:
            row[-1] += token
            state = "plain"
    return rows, state == "quoted"


def parse_file(file):
    """Return an archived file with its parse status, header and rows."""
    rows, has_unclosed_quote = split_csv(file["content"])
    status = "readable"
    if not rows:
        status = "no_header"
    elif has_unclosed_quote:
        status = "unclosed_quote"
    elif max(map(len, rows)) > len(rows[0]):
        status = "overlong_row"
    header = rows[0] if len(rows) > has_unclosed_quote else None
    return {**file, "status": status, "header": header, "rows": rows[1:]}


def parse_csv_files(archive):
    """Parse an archive's CSV files in path order."""
    files = sorted(archive, key=lambda file: file["source_file"])
    return [parse_file(file) for file in files if file["source_file"].endswith(".csv")]


def extract_lineage(path):
    """Extract the region, feed day and batch date from a file path."""
    directory, _, file_name = path.rpartition("/")
    parent = directory.rpartition("/")[2]
    region_match = re.search("insurance_details_us_([a-z]+)_day", parent, re.I)
    day_matches = re.findall("day[ _-]?([0-9]+)", f"{file_name}/{directory}", re.I)
    date_match = re.search("([0-9]{4})[-_]([0-9]{2})[-_]([0-9]{2})", file_name)
    return {
        "region": region_match[1] if region_match else parent,
        "detected_day": str(int(day_matches[0])) if day_matches else "unknown",
        "batch_date": "-".join(date_match.groups()) if date_match else None,
    }


def ingest_rows(archive):
    """Return the data rows of all readable files, with their lineage, header and cells."""
    return [
        {
            "source_file": file["source_file"],
            "row_no": row_no,
            **extract_lineage(file["source_file"]),
            "header": file["header"],
            "cells": [
                None if cell in MISSING_MARKERS else cell
                for cell in row + [""] * (len(file["header"]) - len(row))
            ],
        }
        for file in parse_csv_files(archive)
        if file["status"] == "readable"
        for row_no, row in enumerate(file["rows"], 1)
    ]


def normalize_header(name):
    """Normalize a header name to lowercase letters, digits and underscores."""
    return "".join(
        char for char in "_".join(name.split()) if char.isalnum() or char == "_"
    ).lower()


def group_cells_by_name(row):
    """Group an ingested row's cells, followed by its lineage values, by normalized column name."""
    lineage_columns = ["source_file", "region", "detected_day", "batch_date"]
    cells_by_name = {}
    cells = row["cells"] + [row[name] for name in lineage_columns]
    for name, cell in zip(row["header"] + lineage_columns, cells):
        cells_by_name.setdefault(normalize_header(name), []).append(cell)
    return cells_by_name


def get_usable_cells(cells):
    """Trim cells and drop null-like values before coalescing duplicate columns."""
    trimmed = (cell.strip() for cell in cells if cell)
    return [cell for cell in trimmed if cell.lower() not in ("", "nan", "none")]


def merge_colliding_cells(cells_by_name):
    """Coalesce grouped cells into one value per column name."""
    return {
        name: next(iter(get_usable_cells(cells) if cells[1:] else cells), None)
        for name, cells in cells_by_name.items()
    }


def trim_to_null(value):
    """Return trimmed text, or None if it is null-like; non-strings are returned unchanged."""
    if not isinstance(value, str):
        return value
    return None if value.strip() in ("", "nan", "None") else value.strip()


def to_title_case(text):
    """Capitalize each run of letters."""
    return text and "".join(
        "".join(run).capitalize() for _, run in groupby(text, str.isalpha)
    )


def parse_date(value):
    """Parse a month-first or ISO date string, returning None if it is invalid."""
    if not isinstance(value, str):
        return value
    patterns = [
        r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
        r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
    ]
    for match in filter(
        None, (re.fullmatch(pattern, value.strip(), re.A) for pattern in patterns)
    ):
        try:
            return datetime.date(
                **{part: int(text) for part, text in match.groupdict().items()}
            )
        except ValueError:
            return None
    return None


def round_half_up(number, scale, precision):
    """Round half up to ``scale`` decimal places; return None if it overflows ``precision``."""
    if abs(number) >= 10**precision:
        return None
    result = number.quantize(decimal.Decimal(10) ** -scale, decimal.ROUND_HALF_UP) + 0
    return result if abs(result) < 10 ** (precision - scale) else None


def parse_amount(value):
    """Parse a currency string as decimal(18,2), returning None if it is invalid or overflows."""
    if not isinstance(value, str):
        return value
    stripped = re.sub("[,$]", "", value).strip()
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", stripped, re.A | re.I
    )
    return round_half_up(decimal.Decimal(stripped), 2, 18) if is_number else None


def cleaned(row):
    """Clean a row whose duplicate columns are already coalesced, and add the derived columns."""

    def clean_cell(name, cell):
        if name in (*DATE_COLUMNS, "payment_date"):
            return parse_date(cell)
        if name in AMOUNT_COLUMNS:
            return parse_amount(cell)
        if name in TITLE_CASE_COLUMNS:
            return to_title_case(trim_to_null(cell))
        return None if cell in ("", "nan", "None") else cell

    row = {name: clean_cell(name, cell) for name, cell in row.items()}

    def days_between(start_col, end_col):
        return (
            (row[end_col] - row[start_col]).days
            if row.get(start_col) and row.get(end_col)
            else None
        )

    age_days = days_between("dob", "policy_start_dt")
    parts = (row[name] for name in HASH_COLUMNS if name in row)
    hash_input = "||".join("" if part is None else str(part) for part in parts)
    return row | {
        "age_at_policy_start": None if age_days is None else age_days // 365,
        "days_delay": days_between("next_premium_dt", "actual_premium_paid_dt"),
        "row_hash": hashlib.md5(hash_input.encode()).hexdigest(),
    }


def clean_feed(combined_rows):
    """Clean and deduplicate a combined feed, keeping the duplicate with the lowest ``row_id``."""
    unique_rows = {}
    for row in sorted(combined_rows, key=lambda row: row["row_id"]):
        cells_by_name = {
            name: [row[column] for column in (name, f"{name}_1") if column in row]
            for name in row
            if name != "row_id" and not name.endswith("_1")
        }
        cleaned_row = cleaned(merge_colliding_cells(cells_by_name))
        unique_rows.setdefault(
            tuple(cleaned_row.values()), {"row_id": row["row_id"], **cleaned_row}
        )
    return list(unique_rows.values())


def standardized(row, suffixes=("",)):
    """Map a row to the canonical schema, coalescing each column with its aliases."""

    def resolve_column(name):
        aliases = (name, *ALIASES[name])
        source_columns = [alias + suffix for alias in aliases for suffix in suffixes]
        candidates = [trim_to_null(row.get(column)) for column in source_columns]
        first_non_null = next(
            (value for value in candidates if value is not None), None
        )
        if name in DATE_COLUMNS:
            return parse_date(first_non_null)
        return (
            parse_amount(first_non_null) if name in AMOUNT_COLUMNS else first_non_null
        )

    return {name: resolve_column(name) for name in ALIASES}


def standardize_feed(staged_rows):
    """Standardize a staged feed in which duplicate column names have the suffix ``_1``."""
    return [
        {"row_id": row["row_id"], "detected_day": row["detected_day"]}
        | standardized(row, ("", "_1"))
        for row in staged_rows
    ]


def load_master(archive, transform=list):
    """Ingest an archive, apply ``transform``, then clean, deduplicate per file and standardize."""
    unique_rows = {}
    for row in transform(ingest_rows(archive)):
        cleaned_row = cleaned(merge_colliding_cells(group_cells_by_name(row)))
        lineage = {
            name: row[name] for name in ("source_file", "row_no", "detected_day")
        }
        unique_rows.setdefault(
            (row["source_file"], *cleaned_row.values()),
            lineage | standardized(cleaned_row),
        )
    return list(unique_rows.values())

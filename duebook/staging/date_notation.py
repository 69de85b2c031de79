"""Infer a feed's date columns and date formats from its values.

A date that starts with a four-digit year or has a month name is unambiguous, as is ``25/3/2024``.
Only a value like ``3/7/2024`` has an ambiguous day/month order. It is resolved by majority vote of
the numeric dates that are valid in only one order, regardless of separator or year format: first
within its column, then within its file. Without a majority, the default is month first.
Inference is independent for each file. Any time component is ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duebook.functions import headers
from duebook.functions.dates import CENTURY_START, parsed_date
from duebook.functions.sql import literal_list, aliased_columns, with_bindings
from duebook.functions.text import present
from duebook.layout import COLUMN_ALIASES, DATE_COLUMNS
from duebook.operators.joins import broadcast_or_salted_join
from duebook.runtime import checkpointed
from duebook.sources.landing import Pieces
from duebook.staging.files import explode_rows, extract_readable_bodies
from duebook.staging.ingest import read_bodies

# The normalized names of the canonical date columns and their aliases.
DATE_COLUMN_NAMES = tuple(
    name
    for canonical in DATE_COLUMNS
    for name in (canonical, *COLUMN_ALIASES.get(canonical, ()))
)

_MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_WORD = "[A-Za-z]{3,9}"
_DAY = "[0-9]{1,2}"
_YEAR = "(?:[0-9]{4}|[0-9]{2})"
_DATE_PATTERNS = (
    rf"(?:{_DAY}|{_WORD})([-/. ])(?:{_DAY}|{_WORD})(?:\2|, ){_YEAR}",
    rf"[0-9]{{4}}([-/. ])(?:{_DAY}|{_WORD})\3{_DAY}",
    "(?:19|2[01])[0-9]{6}",
)
_TIME_PATTERN = "(?:[ T][0-9]{1,2}:[0-9]{2}[0-9:.]*(?: ?[AP]M|Z)?)"
_DATE_REGEX = rf"^({'|'.join(_DATE_PATTERNS)}){_TIME_PATTERN}?\z"

_NORMALIZED_NAMES = headers.normalize_header_names("header")
_IS_DATE_COLUMN = f"transform({_NORMALIZED_NAMES}, name -> name IN ({literal_list(DATE_COLUMN_NAMES)}))"

# Select one of a cell's candidate dates (``readings``) by its column's convention (``habit``).
_SELECTED_CANDIDATE = "try_element_at(readings, IF(habit.day_first, -1, 1))"


def _date_candidate_sql(order: str) -> str:
    """Return SQL for the format and date of ``parts`` in the given field order; null if invalid."""
    part = {field: f"parts[{order.index(field)}]" for field in order}
    number = {field: f"numbers[{order.index(field)}]" for field in order}
    month_names = literal_list(
        variant for name in _MONTHS for variant in (name[:3], name)
    )
    month_from_name = (
        f"(array_position(array({month_names}), lower({part['M']})) + 1) DIV 2"
    )
    format_tokens = {
        "y": f"repeat('y', length({part['y']}))",
        "M": f"repeat('M', IF(length({part['M']}) < 3, 1, least(length({part['M']}), 4)))",
        "d": "'d'",
    }
    first, second, third = (format_tokens[field] for field in order)
    delimited_format = (
        f"concat({first}, get(marks, 0), {second}, get(marks, 1), {third})"
    )
    is_valid = f"""mm BETWEEN 1 AND 12 AND yy > 0
        AND {number["d"]} BETWEEN 1 AND day(last_day(make_date(yy, mm, 1)))"""
    candidate = f"""struct(
        coalesce({delimited_format}, 'yyyyMMdd') AS notation,
        make_date(yy, mm, {number["d"]}) AS parsed_date,
        IF(length({part["M"]}) < 3, '{order}', NULL) AS numeric_order)"""
    expanded_year = f"{CENTURY_START} + pmod({number['y']} - {CENTURY_START}, 100)"
    return with_bindings(
        f"IF({is_valid}, {candidate}, NULL)",
        yy=f"IF(length({part['y']}) = 4, {number['y']}, {expanded_year})",
        mm=f"coalesce({number['M']}, int({month_from_name}))",
    )


def _date_candidates_sql(value: str) -> str:
    """Return SQL for the valid candidate dates of a trimmed value, month-first before day-first."""
    year_first = _date_candidate_sql("yMd")
    year_last = f"{_date_candidate_sql('Mdy')}, {_date_candidate_sql('dMy')}"
    compact_parts = "array(left(shaped, 4), substr(shaped, 5, 2), right(shaped, 2))"
    candidates = with_bindings(
        f"array_compact(IF(parts[0] RLIKE '[0-9]{{4}}', array({year_first}), array({year_last})))",
        marks="regexp_extract_all(shaped, ', |[-/. ]', 0)",
        parts=f"IF(size(marks) = 0, {compact_parts}, split(shaped, ', |[-/. ]'))",
        numbers="transform(parts, part -> IF(part < 'A', int(part), NULL))",
    )
    date_match = f"regexp_extract({value}, r'{_DATE_REGEX}', 1)"
    return with_bindings(f"IF(shaped != '', {candidates}, array())", shaped=date_match)


def infer_date_conventions(bodies: DataFrame) -> DataFrame:
    """Return each file's date conventions as ``habits``, a map keyed by column position.

    Every column with a date value or a known date column name has an entry: its field order
    (``day_first``), the source of that decision (``decided_by``), and whether it is a date column
    (``holds_dates``), either by name or because more than half of its values are dates.
    """
    unambiguous_order = "IF(size(readings) = 1, readings[0].numeric_order, NULL)"
    column_stats = aliased_columns(
        lead=f"count_if({unambiguous_order} = 'dMy') - count_if({unambiguous_order} = 'Mdy')",
        dates="count_if(size(readings) > 0)",
        filled="count(*)",
    )
    convention = """struct(
        coalesce(nullif(each.lead, 0), lead) > 0 AS day_first,
        CASE WHEN each.lead != 0 THEN 'column' WHEN lead != 0 THEN 'file' ELSE 'default' END
            AS decided_by,
        each.is_date_name OR 2 * each.dates > each.filled AS holds_dates)"""
    # For a non-outer explode, Spark infers a filter on cells that splits each line once per column.
    return (
        bodies.selectExpr("*", f"{_IS_DATE_COLUMN} AS date_names")
        .transform(explode_rows)
        .selectExpr(
            "source_file", "date_names", "posexplode_outer(cells) AS (place, cell)"
        )
        .selectExpr(
            "*", "date_names[place] AS is_date_name", f"{present('cell')} AS value"
        )
        .filter("value IS NOT NULL")
        .selectExpr("*", f"{_date_candidates_sql('value')} AS readings")
        .groupBy("source_file", "place", "is_date_name")
        .agg(*column_stats)
        .filter("is_date_name OR dates > 0")
        .groupBy("source_file")
        .agg(
            *aliased_columns(
                lead="coalesce(sum(lead) FILTER (WHERE is_date_name OR 2 * dates > filled), 0)",
                tallies="collect_list(struct(place, is_date_name, lead, dates, filled))",
            )
        )
        .selectExpr(
            "source_file",
            f"map_from_entries(transform(tallies, each -> struct(each.place, {convention}))) AS habits",
        )
    )


def infer_dates(whole_files: DataFrame) -> DataFrame:
    """Return each non-empty date column cell with its format (``notation``) and ``parsed_date``.

    ``decided_by`` is ``value``, ``column``, ``file`` or ``default`` for a parsed cell. The format
    and date are null for ``unreadable`` and for ``not_a_date_column``, which flags date-like values
    in non-date columns. The second pass reads only the columns identified by the first.
    """
    conventions_df = checkpointed(
        infer_date_conventions(extract_readable_bodies(whole_files))
    )
    joined_df = broadcast_or_salted_join(
        whole_files, conventions_df, ["source_file"], ["piece"], "inner", hot={}
    )
    decided_by = """CASE
        WHEN NOT habit.holds_dates THEN IF(size(readings) > 0, 'not_a_date_column', NULL)
        WHEN size(readings) = 0 THEN 'unreadable'
        WHEN size(array_distinct(readings.parsed_date)) = 1 THEN 'value'
        ELSE habit.decided_by END"""
    parse_result = with_bindings(
        f"struct(IF(habit.holds_dates, {_SELECTED_CANDIDATE}, NULL) AS best, {decided_by} AS decided_by)",
        readings=_date_candidates_sql("value"),
    )
    return (
        extract_readable_bodies(joined_df, keep=["habits"])
        .selectExpr("*", f"{_NORMALIZED_NAMES} AS names")
        .selectExpr(
            "* EXCEPT (names)", f"{headers.disambiguate_header_names('names')} AS names"
        )
        .transform(explode_rows)
        .selectExpr("*", "explode(habits) AS (place, habit)")
        .selectExpr("*", "names[place] AS column_name", "cells[place] AS raw_value")
        .selectExpr("*", f"{present('raw_value')} AS value")
        .filter("value IS NOT NULL")
        .selectExpr(
            "*",
            f"inline(filter(array({parse_result}), each -> each.decided_by IS NOT NULL))",
        )
        .select(
            "source_file",
            "row_no",
            "column_name",
            "raw_value",
            "best.notation",
            "best.parsed_date",
            "decided_by",
        )
    )


@dataclass(frozen=True)
class DateParser:
    """Converts the columns in ``DATE_COLUMN_NAMES`` to ISO dates while feeds are combined.

    Tries ``formats`` in order. If none are given, infers each file's date formats.
    """

    formats: Sequence[str] = ()

    def study(self, inspected: Pieces) -> Pieces:
        """Add date parsing metadata to the chunks before reading, to avoid shuffling content."""
        metadata_df = inspected.rows.selectExpr("*", f"{_IS_DATE_COLUMN} AS is_date")
        if not self.formats:
            metadata_df = metadata_df.join(
                infer_date_conventions(read_bodies(inspected)), "source_file", "left"
            )
        return inspected.with_rows(checkpointed(metadata_df))

    def iso_cells(self) -> str:
        """Return SQL for a row's cells with ISO dates; missing or unparseable dates become null.

        Requires the metadata added by ``study``.
        """
        converted_cell = f"IF(is_date[place], string({self._date()}), cell)"
        return f"transform(cells, (cell, place) -> {converted_cell})"

    def unreadable_cells(self, annotated_chunks: Pieces) -> DataFrame:
        """Return the non-empty date cells that ``iso_cells`` cannot parse and sets to null."""
        is_unparseable = f"is_date[place] AND {present('cell')} IS NOT NULL AND {self._date()} IS NULL"
        issue = f"IF({is_unparseable}, struct(header[place] AS column_name, cell AS raw_value), NULL)"
        issues = f"inline(array_compact(transform(cells, (cell, place) -> {issue})))"
        return explode_rows(read_bodies(annotated_chunks)).selectExpr(
            "source_file", "row_no", issues
        )

    def _date(self) -> str:
        if self.formats:
            return with_bindings(
                parsed_date("value", self.formats), value=present("cell")
            )
        candidates = _date_candidates_sql(present("cell"))
        return with_bindings(
            f"{_SELECTED_CANDIDATE}.parsed_date",
            habit="habits[place]",
            readings=candidates,
        )

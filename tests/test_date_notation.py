"""Test date column detection and date format inference."""

import datetime

from duebook.layout import COLUMN_ALIASES, DATE_COLUMNS
from duebook.sources.archive import archive_to_chunks
from duebook.staging.date_notation import infer_dates
from duebook.staging.queries import infer_date_formats
from tests.support import plain_rules as plain
from tests.support.awkward import TABLE_TYPES
from tests.support.rows import (
    arrow_table,
    collect_dicts,
    read_rows,
    collect_sorted_tuples,
)

MARCH_7 = datetime.date(2024, 3, 7)
JULY_3 = datetime.date(2024, 7, 3)


def infer(spark, **file_contents):
    rows = [
        {"source_file": f"{name}.csv", "content": text}
        for name, text in file_contents.items()
    ]
    archive_df = spark.createDataFrame(arrow_table(rows, TABLE_TYPES["feed_files"]))
    return infer_dates(archive_to_chunks(archive_df))


def test_resolves_ambiguous_dates_by_column_then_file_then_default(spark):
    cells_df = infer(
        spark,
        a="due,paid\n3/7/2024,3/7/2024\n3/25/2024,25/3/2024\n3/26/2024,\n3/27/2024,\n",
        b="due,paid\n3/7/2024,25/3/2024\n",
        c="due\n3/7/2024\n",
    )

    ambiguous_df = cells_df.filter("raw_value = '3/7/2024'")

    assert collect_sorted_tuples(
        ambiguous_df, "source_file", "column_name", "parsed_date", "decided_by"
    ) == [
        ("a.csv", "due", MARCH_7, "column"),
        ("a.csv", "paid", JULY_3, "column"),
        ("b.csv", "due", JULY_3, "file"),
        ("c.csv", "due", MARCH_7, "default"),
    ]


def test_reports_formats_and_leaves_invalid_dates_null(spark):
    expected = {
        "07.03.24": ("d.M.yy", MARCH_7, "column"),
        "2/30/2024": (None, None, "unreadable"),
        "2024-03-07": ("yyyy-M-d", MARCH_7, "value"),
        "2024-03-07 10:30:00": ("yyyy-M-d", MARCH_7, "value"),
        "20240307": ("yyyyMMdd", MARCH_7, "value"),
        "25-12-58": ("d-M-yy", datetime.date(2058, 12, 25), "value"),
        "3/7-2024": (None, None, "unreadable"),
        "7 March 2024": ("d MMMM yyyy", MARCH_7, "value"),
        "Mar 7, 2024": ("MMM d, yyyy", MARCH_7, "value"),
        "TBD": (None, None, "unreadable"),
    }
    lines = "".join(
        f'"{value}",{"1-2-2024" if value == "TBD" else 5}\n' for value in expected
    )

    cells_df = infer(spark, feed=f"when,code\n{lines}")

    expected["1-2-2024"] = (None, None, "not_a_date_column")
    assert collect_sorted_tuples(
        cells_df, "raw_value", "notation", "parsed_date", "decided_by"
    ) == [(value, *outcome) for value, outcome in sorted(expected.items())]


def test_two_digit_years_map_to_1969_through_2068(spark):
    cells_df = infer(spark, feed="born\n25.1.68\n25.1.69\n")

    assert collect_sorted_tuples(cells_df, "row_no", "year(parsed_date)") == [
        (1, 2068),
        (2, 1969),
    ]


def test_inference_is_isolated_per_file(spark):
    cells_df = infer(
        spark,
        own="seen\n3/7/24\n25/3/2024\n26/3/2024\n27/3/2024\n",
        other="seen\n3/25/24\n" + "junk\n" * 50,
    )

    assert collect_sorted_tuples(
        cells_df.filter("row_no = 1"), "source_file", "parsed_date", "decided_by"
    ) == [
        ("other.csv", None, "not_a_date_column"),
        ("own.csv", JULY_3, "column"),
    ]


def test_inference_covers_all_dates_parsed_by_configured_formats(spark, sample_dir):
    date_columns = {
        name
        for canonical in DATE_COLUMNS
        for name in (canonical, *COLUMN_ALIASES.get(canonical, ()))
    }
    expected = {
        (
            row["source_file"],
            row["row_no"],
            plain.normalize_header(name),
        ): plain.parse_date(cell)
        for row in plain.ingest_rows(read_rows(sample_dir, "feed_files"))
        for name, cell in zip(row["header"], row["cells"])
        if plain.normalize_header(name) in date_columns and plain.parse_date(cell)
    }

    inferred = {
        (cell["source_file"], cell["row_no"], cell["column_name"]): cell
        for cell in collect_dicts(
            infer_date_formats(spark, sample_dir).filter("parsed_date IS NOT NULL")
        )
    }

    assert {key: inferred[key]["parsed_date"] for key in expected} == expected
    for key in inferred.keys() - expected.keys():
        date = inferred[key]["parsed_date"]
        raw_value = inferred[key]["raw_value"].strip()
        date_format = {"d.M.yy": "%d.%m.%y", "M.d.yy": "%m.%d.%y"}[
            inferred[key]["notation"]
        ]
        assert raw_value == date.strftime(date_format)

"""Test the raw and combined feed queries against a row-by-row reference implementation."""

import datetime
from collections import Counter
from decimal import Decimal

from duebook.catalog import load_sql_queries
from duebook.functions.headers import disambiguate_column_names
from duebook.layout import DATE_COLUMNS, HOLDING_KEY, LINEAGE_COLUMNS
from duebook.plans import queries as jobs
from duebook.quality.queries import header_drift
from duebook.staging import queries as staging
from duebook.streaming.queries import load_daily_feeds
from duebook.warehouse.reports import REPORT_NAMES
from tests.support import plain_rules as plain
from tests.support.awkward import write_tables
from tests.support.feed_terms import ALIASES, HASH_COLUMNS
from tests.support.rows import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    read_rows,
    sql_rows,
)


def archive(data_dir):
    return read_rows(data_dir, "feed_files")


def combined(data_dir):
    return read_rows(data_dir, "combined_feed")


def test_ingest_feeds(spark, data_dir):
    assert_same_rows(
        jobs.ingest_feeds(spark, data_dir), plain.ingest_rows(archive(data_dir))
    )


def test_skip_bad_files(spark, data_dir):
    def build_expected_row(file):
        is_readable = file["status"] == "readable"
        short_rows = [row for row in file["rows"] if len(row) < len(file["header"])]
        return {
            "source_file": file["source_file"],
            "status": file["status"],
            "data_rows": len(file["rows"]) if is_readable else None,
            "short_rows": len(short_rows) if is_readable else None,
            "is_explained": None if is_readable else True,
        }

    report_df = staging.skip_bad_files(spark, data_dir)

    assert_same_rows(
        report_df.selectExpr("* EXCEPT (error)", "error != '' AS is_explained"),
        [build_expected_row(file) for file in plain.parse_csv_files(archive(data_dir))],
    )


def test_ingest_summary(spark, data_dir):
    files = plain.parse_csv_files(archive(data_dir))
    readable_files = [file for file in files if file["status"] == "readable"]
    column_names = (
        name for file in readable_files for name in (*file["header"], *LINEAGE_COLUMNS)
    )
    expected = {
        "total_raw_files_scanned": len(files),
        "total_rows": sum(len(file["rows"]) for file in readable_files),
        "columns": list(dict.fromkeys(column_names)),
        "failed_files": [
            file["source_file"] for file in files if file["status"] != "readable"
        ],
    }

    assert_same_rows(staging.ingest_summary(spark, data_dir), [expected])


def test_tag_file_lineage(spark, data_dir):
    paths = [file["source_file"] for file in plain.parse_csv_files(archive(data_dir))]

    tagged_df = staging.tag_file_lineage(spark, data_dir).withColumnRenamed(
        "feed_region", "region"
    )

    assert_same_rows(
        tagged_df,
        [{"source_file": path, **plain.extract_lineage(path)} for path in paths],
    )


def test_normalize_headers(spark, data_dir):
    columns = ("source_file", "position", "raw_name", "normalized_name", "unique_name")
    expected = []
    for file in plain.parse_csv_files(archive(data_dir)):
        header = file["header"] or []
        names = [plain.normalize_header(name) for name in header]
        for position, name_variants in enumerate(
            zip(header, names, disambiguate_column_names(names)), 1
        ):
            expected.append(
                dict(zip(columns, (file["source_file"], position, *name_variants)))
            )

    assert_same_rows(staging.normalize_headers(spark, data_dir), expected)


def test_header_drift(spark, data_dir):
    files = [
        file for file in plain.parse_csv_files(archive(data_dir)) if file["header"]
    ]
    counts = Counter(tuple(file["header"]) for file in files)
    first_files = {}
    for file in sorted(files, key=lambda file: file["received_at"]):
        first_files.setdefault(tuple(file["header"]), file)
    baseline_columns = set(
        min(
            counts,
            key=lambda header: (-counts[header], first_files[header]["source_file"]),
        )
    )
    expected = [
        {
            "first_file": file["source_file"],
            "first_received_at": file["received_at"],
            "header": list(header),
            "files": counts[header],
            "added_columns": sorted(set(header) - baseline_columns),
            "missing_columns": sorted(baseline_columns - set(header)),
        }
        for header, file in first_files.items()
    ]

    assert_same_rows(header_drift(spark, data_dir), expected)


def test_merge_duplicate_columns(spark, data_dir):
    expected = [
        {
            "source_file": row["source_file"],
            "row_no": row["row_no"],
            "column_name": name,
            "value": next(iter(plain.get_usable_cells(cells)), None),
            "conflict": len(set(plain.get_usable_cells(cells))) > 1,
        }
        for row in plain.ingest_rows(archive(data_dir))
        for name, cells in plain.group_cells_by_name(row).items()
        if len(cells) > 1
    ]

    assert_same_rows(staging.merge_duplicate_columns(spark, data_dir), expected)


def test_conform_feed_files(spark, data_dir):
    expected = [
        {"source_file": row["source_file"], "row_no": row["row_no"]}
        | plain.standardized(
            plain.merge_colliding_cells(plain.group_cells_by_name(row))
        )
        for row in plain.ingest_rows(archive(data_dir))
    ]

    assert_same_rows(staging.conform_feed_files(spark, data_dir), expected)


def test_load_daily_feeds_matches_full_load(spark, data_dir):
    assert_same_rows(
        load_daily_feeds(spark, data_dir), plain.load_master(archive(data_dir))
    )


def test_csv_round_trip_between_stages_preserves_values(spark, data_dir):
    def compute_stage_metrics(stage, day, rows):
        cells = [row.get(name) for row in rows for name in ALIASES]
        premiums = [
            row["premium_amt"] for row in rows if row.get("premium_amt") is not None
        ]
        dates = [
            (row.get("next_premium_dt"), row.get("actual_premium_paid_dt"))
            for row in rows
        ]
        delays = [(paid - due).days for due, paid in dates if due and paid]
        metrics = {
            "null_cells": cells.count(None),
            "text_length": sum(len(cell) for cell in cells if isinstance(cell, str)),
            "premium_total": sum(premiums) if premiums else None,
            "delay_total": sum(delays) if delays else None,
        }
        metrics = (
            dict.fromkeys(metrics) if stage in ("combined", "cleaned") else metrics
        )
        return {"stage": stage, "detected_day": day, "row_count": len(rows), **metrics}

    master_rows = plain.load_master(archive(data_dir))
    stages = {
        "combined": plain.ingest_rows(archive(data_dir)),
        "cleaned": master_rows,
        "standardized": master_rows,
        "fixed": [row | {"country": "United States"} for row in master_rows],
        "issues": [
            row for row in master_rows for key in HOLDING_KEY if row[key] is None
        ],
    }
    expected = [
        compute_stage_metrics(stage, "all", rows) for stage, rows in stages.items()
    ] + [
        compute_stage_metrics(
            stage, day, [row for row in stages[stage] if row["detected_day"] == day]
        )
        for stage in list(stages)[:3]
        for day in {row["detected_day"] for row in master_rows}
    ]

    assert_same_rows(jobs.write_csv_stages(spark, data_dir), expected)


def test_clean_feed(spark, data_dir):
    assert_same_rows(
        jobs.clean_feed(spark, data_dir), plain.clean_feed(combined(data_dir))
    )


def test_standardize_feed(spark, data_dir):
    expected = plain.standardize_feed(combined(data_dir))

    assert_same_rows(jobs.standardize_feed(spark, data_dir), expected)


def test_cleaning_summary(spark, data_dir):
    rows_in = len(combined(data_dir))
    rows_out = len(plain.clean_feed(combined(data_dir)))

    [summary] = collect_dicts(staging.cleaning_summary(spark, data_dir))

    assert list(summary.values())[:3] == [rows_in, rows_out, rows_in - rows_out]
    assert sorted(summary["parsed_date_columns"]) == sorted(DATE_COLUMNS)
    assert summary["hash_columns"] == [
        name for name in HASH_COLUMNS if name != "payment_date"
    ]


def test_standardize_summary(spark, data_dir):
    rows = plain.standardize_feed(combined(data_dir))
    null_counts = {
        f"missing_{key}": sum(row[key] is None for row in rows) for key in HOLDING_KEY
    }

    summary_df = staging.standardize_summary(spark, data_dir)

    assert_same_rows(
        summary_df, [{"rows_in": len(rows), "rows_out": len(rows), **null_counts}]
    )


def test_reconcile_stages(spark, data_dir):
    rows = combined(data_dir)
    standardized_rows = plain.standardize_feed(plain.clean_feed(rows))
    expected = []
    for day, input_count in Counter(
        plain.cleaned(row)["detected_day"] for row in rows
    ).items():
        output_rows = [row for row in standardized_rows if row["detected_day"] == day]
        expected.append(
            {
                "detected_day": day,
                "input_rows": input_count,
                "cleaned_rows": len(output_rows),
                "duplicates_dropped": input_count - len(output_rows),
                "standardized_rows": len(output_rows),
                "missing_customer_id": sum(
                    row["customer_id"] is None for row in output_rows
                ),
                "missing_policy_id": sum(
                    row["policy_id"] is None for row in output_rows
                ),
                "premium_total": sum(row["premium_amt"] or 0 for row in output_rows),
            }
        )

    assert_same_rows(jobs.reconcile_stages(spark, data_dir), expected)


def test_export_clean_master(spark, data_dir):
    genders = {"m": "Male", "male": "Male", "f": "Female", "female": "Female"}

    def format_value(value):
        if isinstance(value, datetime.date):
            return f"{value.day:02}-{value.month:02}-{value.year:04}"
        return str(value) if isinstance(value, Decimal) else value

    def build_export_record(row):
        record = plain.standardized(row, ("", "_1"))
        full_name, first, middle, last, fallback_last = (
            plain.trim_to_null(row[f"customer_{part}"])
            for part in (
                "name",
                "first_name",
                "middle_name",
                "last_name",
                "last_name_1",
            )
        )
        record |= {
            "customer_name": " ".join(
                filter(None, [first, middle, last or fallback_last])
            )
            or full_name,
            "gender": genders.get((record["gender"] or "").lower(), record["gender"]),
            "marital_status": plain.to_title_case(record["marital_status"]),
            "region": plain.to_title_case(record["region"]),
            "country": "USA",
        }
        return {name: format_value(value) for name, value in record.items()}

    unique_records = {}
    for row in sorted(combined(data_dir), key=lambda row: row["row_id"]):
        record = build_export_record(row)
        unique_records.setdefault(
            tuple(record.values()), {"row_id": row["row_id"], **record}
        )

    assert_same_rows(
        jobs.export_clean_master(spark, data_dir), list(unique_records.values())
    )


def test_feeds_to_reports(spark, data_dir, tmp_path):
    def load_order_key(row):
        day = row["detected_day"]
        return (
            float("inf") if day == "unknown" else int(day),
            row["source_file"],
            row["row_no"],
        )

    master_rows = sorted(plain.load_master(archive(data_dir)), key=load_order_key)
    policy_rows = [
        row | {"record_id": n, "country": "United States"}
        for n, row in enumerate(master_rows)
    ]
    write_tables(tmp_path, {"policy_records": policy_rows})
    expected = []
    for report in REPORT_NAMES:
        for position, row in enumerate(
            sql_rows(connect_duckdb(tmp_path), load_sql_queries()[report]), 1
        ):
            label, value, *_ = row.values()
            if report == "policies_ending_soon":
                value = int(row["policy_end_date"].strftime("%Y%m%d"))
            row_key = {"report": report, "position": position}
            expected.append({**row_key, "label": label, "value": value})

    assert {row["report"] for row in expected} == set(REPORT_NAMES)
    assert_same_rows(jobs.feeds_to_reports(spark, data_dir), expected)

"""Tests for the staging jobs and pipeline: outputs, failure modes and crash recovery."""

import datetime
import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from duebook.errors import IntegrityError, MissingInputError
from duebook.plans import stage_jobs
from duebook.plans.pipeline import run_pipeline
from duebook.sources.tables import Table
from duebook.staging import stage_tables
from duebook.staging.cleaning import clean
from duebook.staging.days import DayPartitioner
from duebook.staging.summaries import compute_output_metrics
from duebook.streaming.daily_feeds import load_landed_files
from tests.support.feeds import RAW_FILES
from tests.support.rows import records, collect_sorted_tuples, write_files

NEW_YEAR = datetime.date(2025, 1, 1)


def list_day_partitions(table_dir):
    return sorted({path.name for path in table_dir.glob("load=*/detected_day=*")})


def test_pipeline_writes_all_outputs_and_resumes_after_crash(
    spark, tmp_path, crash_before_publishing
):
    raw_dir = write_files(tmp_path / "raw", RAW_FILES)
    output_dir = tmp_path / "out"

    def get_table_versions():
        staging_tables = ["staging/combined", "staging/cleaned"]
        tables = [*staging_tables, "warehouse/dim_date", "reports/top_customers"]
        return [
            Table(spark, f"{output_dir}/{name}").current().number for name in tables
        ]

    with crash_before_publishing("standardized"):
        run_pipeline(spark, raw_dir, str(output_dir), NEW_YEAR)
    assert get_table_versions() == [1, 1, 0, 0]

    reports = run_pipeline(spark, raw_dir, str(output_dir), NEW_YEAR)
    assert get_table_versions() == [1, 1, 1, 1]
    assert collect_sorted_tuples(reports["premium_by_region"]) == [
        ("East", 2400, 200_000, 1),
        ("West", 50, 7000, 2),
    ]
    assert (
        collect_sorted_tuples(reports["policies_ending_soon"], "customer_name")
        == [("Ann O'Neil",)] * 2
    )

    for table in ("combined", "cleaned", "standardized", "standardized_fixed"):
        assert list_day_partitions(output_dir / "staging" / table) == [
            "detected_day=1",
            "detected_day=2",
            "detected_day=unknown",
        ]
    ingest_summary = json.loads(
        (output_dir / "staging/ingest_summary.json").read_text()
    )
    assert (
        ingest_summary["total_raw_files_scanned"],
        ingest_summary["total_rows"],
    ) == (5, 5)
    assert ingest_summary["failed_files"] == ["misc/empty.csv", "misc/torn.csv"]
    assert collect_sorted_tuples(
        Table(spark, f"{output_dir}/staging/failed_files").read(), "status"
    ) == [
        ("no_header",),
        ("unclosed_quote",),
    ]
    assert json.loads((output_dir / "reports/cleaning_summary.json").read_text()) == {
        "input_rows": 5,
        "cleaned_rows": 4,
        "duplicates_dropped": 1,
        "parsed_date_columns": [
            "policy_end_dt",
            "next_premium_dt",
            "actual_premium_paid_dt",
        ],
        "hash_columns": [
            "customer_id",
            "policy_id",
            "policy_type",
            "premium_amt",
            "region",
            "next_premium_dt",
            "actual_premium_paid_dt",
        ],
        "cleaned_file": f"{output_dir}/staging/cleaned",
    }
    assert json.loads(
        (output_dir / "reports/standardize_summary.json").read_text()
    ) == {
        "rows_in": 4,
        "rows_out": 4,
        "missing_customer_id": 1,
        "missing_policy_id": 1,
        "standardized_file": f"{output_dir}/staging/standardized",
        "issues_file": f"{output_dir}/reports/missing_keys",
    }
    assert collect_sorted_tuples(
        Table(spark, f"{output_dir}/reports/missing_keys").read(), "row_no", "issue"
    ) == [
        (2, "missing_customer_id"),
        (2, "missing_policy_id"),
    ]

    later_reports = run_pipeline(
        spark, raw_dir, str(output_dir), datetime.date(2030, 1, 1)
    )
    assert get_table_versions() == [1, 1, 1, 2]
    assert collect_sorted_tuples(
        later_reports["policies_ending_soon"], "customer_name"
    ) == [("Bo",)]

    write_files(raw_dir, {"misc/new.csv": "Cust ID\n9\n"})
    with crash_before_publishing("cleaned"):
        run_pipeline(spark, raw_dir, str(output_dir), NEW_YEAR)
    assert get_table_versions() == [2, 1, 1, 2]


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({"notes.txt": "a\n1\n"}, "no CSV file"),
        ({"a.csv": "", "b.csv": "a\n1,2"}, "none of the CSV"),
    ],
)
def test_ingest_fails_without_a_readable_file(spark, tmp_path, files, message):
    with pytest.raises(MissingInputError, match=message):
        stage_jobs.ingest(
            spark, write_files(tmp_path / "raw", files), f"{tmp_path}/staging"
        )


@pytest.mark.parametrize(
    "job", [stage_jobs.clean, stage_jobs.standardize, stage_jobs.export_master]
)
def test_stage_fails_on_missing_input(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="no staged input"):
        job(spark, f"{tmp_path}/staging", f"{tmp_path}/reports")


def test_stages_accept_external_csv(spark, tmp_path):
    csv_text = (
        "Customer ID,Policy ID,Region,Next Premium Dt,Payment Date,Premium Amt,Country,region\n"
        '007,P, ,1/1/2024,1/11/2024,"$1,200",Canada,west\n'
        "007,P,WEST,2024-01-01,01/11/2024,1200.00,Canada,north\n"
        "8,P,east,1/1/2024,N/A,5,,west\n"
    )
    staging_dir = write_files(tmp_path, {"combined.csv": csv_text})
    reports_dir = f"{tmp_path}/reports"

    cleaned_df = stage_jobs.clean(spark, staging_dir, reports_dir, file_format="csv")
    standardized_df = stage_jobs.standardize(
        spark, staging_dir, reports_dir, file_format="csv"
    )
    fixed_df = stage_jobs.fix_country(spark, staging_dir, file_format="csv")

    assert collect_sorted_tuples(cleaned_df, "row_id", "region", "days_delay") == [
        (1, "West", 10),
        (3, "East", None),
    ]
    assert collect_sorted_tuples(standardized_df, "country") == [(None,), ("Canada",)]
    assert collect_sorted_tuples(fixed_df, "customer_id", "premium_amt", "country") == [
        ("007", Decimal(1200), "United States"),
        ("8", Decimal(5), "United States"),
    ]
    summary = json.loads((tmp_path / "reports/standardize_summary.json").read_text())
    assert summary["issues_file"] is None
    assert not (tmp_path / "reports/missing_keys").exists()


@pytest.mark.parametrize(
    ("files", "rows_sent", "rows_kept", "csv_scans"),
    [(RAW_FILES, 5, 4, 6), ({"day1.csv": "Cust ID\n"}, 0, 0, 5)],
)
def test_run_stages_reuses_row_counts(
    spark, tmp_path, scans, files, rows_sent, rows_kept, csv_scans
):
    raw_dir = write_files(tmp_path / "raw", files)

    stage_jobs.run_stages(
        spark, raw_dir, f"{tmp_path}/staging", f"{tmp_path}/reports", "csv"
    )

    cleaning_summary = json.loads(
        (tmp_path / "reports/cleaning_summary.json").read_text()
    )
    standardize_summary = json.loads(
        (tmp_path / "reports/standardize_summary.json").read_text()
    )
    assert (cleaning_summary["input_rows"], cleaning_summary["cleaned_rows"]) == (
        rows_sent,
        rows_kept,
    )
    assert (standardize_summary["rows_in"], standardize_summary["rows_out"]) == (
        rows_kept,
        rows_kept,
    )
    assert len(scans) == csv_scans


def test_daily_and_total_metrics_use_single_scan(spark, tmp_path, plan_of):
    late_record = {"record_id": 1, "actual_premium_paid_dt": "2024-01-04"}
    null_record = {"feed_day": None, "customer_id": None, "premium_amt": None}
    df = records(spark, late_record, late_record, null_record).selectExpr(
        "*", "string(feed_day) AS detected_day"
    )
    staged_df = stage_tables.write_stage(df, f"{tmp_path}/stage", "csv")

    metrics_df = compute_output_metrics("any", staged_df, by_day=True, canonical=True)

    metrics_by_day = {row["detected_day"]: row for row in metrics_df.collect()}
    assert (
        metrics_by_day["all"]
        == compute_output_metrics(
            "any", staged_df, by_day=False, canonical=True
        ).first()
    )
    assert {day: (row.row_count, *row[-2:]) for day, row in metrics_by_day.items()} == {
        "all": (3, 200, 6),
        "1": (2, 200, 6),
        None: (1, None, None),
    }
    assert collect_sorted_tuples(
        compute_output_metrics("any", staged_df.limit(0), by_day=True, canonical=True)
    ) == [("any", "all", 0, 0, 0, None, None)]
    final_plan, _ = plan_of(metrics_df, "simple").split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_clean_preserves_source_delay_without_due_date(spark, tmp_path):
    staging_dir = write_files(
        tmp_path, {"combined.csv": 'Days Delay,Note\n"1,200",a\n'}
    )

    cleaned_df = stage_jobs.clean(spark, staging_dir, f"{tmp_path}/reports")

    assert collect_sorted_tuples(
        cleaned_df, "days_delay", "age_at_policy_start", "row_hash = md5('a')"
    ) == [(1200, None, True)]


def test_reconcile_fails_when_stage_loses_rows(spark, tmp_path):
    staging_dir = write_files(tmp_path, {"combined.csv": "id,detected_day\n1,0\n2,0\n"})
    stage_jobs.clean(spark, staging_dir, staging_dir)
    standardized_df = stage_jobs.standardize(spark, staging_dir, staging_dir)
    Table(spark, f"{staging_dir}/standardized").replace(standardized_df.limit(1))

    with pytest.raises(IntegrityError, match="unaccounted for"):
        stage_jobs.reconcile(spark, staging_dir, staging_dir)


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({"combined.csv": ""}, "no header row"),
        ({"combined.csv": "id\n1,2\n"}, "a row has 2 fields"),
        (
            {"combined.csv/a.csv": "id\n1\n", "combined.csv/b.csv": "key\n2\n"},
            "needs one header",
        ),
    ],
)
def test_read_stage_rejects_malformed_or_inconsistent_csv(
    spark, tmp_path, files, message
):
    with pytest.raises(MissingInputError, match=message):
        stage_tables.read_stage(spark, f"{write_files(tmp_path, files)}/combined")


@pytest.mark.parametrize("second", ["Phone 2", "Phone 1", "phone_1"])
def test_numbered_column_is_not_treated_as_name_collision(spark, tmp_path, second):
    csv_text = f"Customer ID,Phone,{second},region,region_1\n1,111,222,,east\n1,111,333,,east\n"

    cleaned_df = stage_jobs.clean(
        spark, write_files(tmp_path, {"combined.csv": csv_text}), str(tmp_path)
    )

    assert collect_sorted_tuples(cleaned_df, *cleaned_df.columns[1:4]) == [
        ("111", "222", "East"),
        ("111", "333", "East"),
    ]


def test_reconcile_fails_when_cleaning_loses_distinct_rows(spark, tmp_path):
    staging_dir = write_files(
        tmp_path, {"combined.csv": "id,detected_day\n1,0\n2,0\n3,0\n"}
    )
    Table(spark, f"{staging_dir}/cleaned").replace(
        stage_jobs.clean(spark, staging_dir, staging_dir).limit(1)
    )
    stage_jobs.standardize(spark, staging_dir, staging_dir)

    with pytest.raises(IntegrityError, match="came 1 times, and cleaning kept 0"):
        stage_jobs.reconcile(spark, staging_dir, staging_dir)


@pytest.mark.parametrize("batches", [["ab"], ["a", "b"], ["b", "a"]])
def test_mixed_schema_files_produce_same_master_regardless_of_batching(
    spark, tmp_path, batches
):
    csv_by_name = {
        "a": "Customer ID,Policy ID,Premium Amt,Days Delay\n1,P,100,5\n1,P,100,40\n",
        "b": "Customer ID,Next Premium Dt,Days Delay\n2,1/1/2024,5\n2,1/1/2024,40\n",
    }

    for batch in batches:
        raw_dir = write_files(
            tmp_path / "raw", {f"{name}.csv": csv_by_name[name] for name in batch}
        )
        master_df = load_landed_files(spark, raw_dir, f"{tmp_path}/out")

    assert collect_sorted_tuples(master_df, "source_file", "row_no") == [
        ("a.csv", 1),
        ("a.csv", 2),
        ("b.csv", 1),
    ]


def test_clean_deduplicates_and_balances_day_partitions_in_one_shuffle(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    day_expr = "string(IF(id < 400000, 0, id DIV 2 % 10))"
    combined_df = session.range(1_200_000).selectExpr(
        "id AS row_id",
        f"{day_expr} AS detected_day",
        f"{day_expr} AS source_file",
        "string(id DIV 2) AS id",
    )

    cleaned_df = clean(combined_df, tasks=DayPartitioner(combined_df))

    assert plan_of(cleaned_df, "simple").count("Exchange") == 1
    file_row_counts = collect_sorted_tuples(
        cleaned_df.groupBy(spark_partition_id().alias("task"), "detected_day").count()
    )
    assert sum(row_count for *_, row_count in file_row_counts) == 600_000
    assert 200 <= len(file_row_counts) < 200 + 10
    assert max(row_count for *_, row_count in file_row_counts) < 1.1 * 600_000 / 200

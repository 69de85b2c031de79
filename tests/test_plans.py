"""Test that the physical plans scale to large inputs."""

import re

import pytest

from duebook.catalog import get_all_queries
from duebook.sources.landing import LandingFolder
from duebook.staging.canonical import standardize
from duebook.staging.cleaning import clean
from duebook.staging.ingest import combine_in_load_order, inspect_feeds
from duebook.warehouse.reports import REPORT_NAMES
from tests.support.awkward import write_tables
from tests.support.feeds import RAW_FILES
from tests.support.plans import find_unscalable_operators
from tests.support.rows import write_files

# The JVM never JIT-compiles methods above this bytecode size, so they run interpreted.
MAX_COMPILED_METHOD_BYTES = 8000

READING_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if query.__module__.split(".")[1]
    in ("analytics", "fees", "quality", "staging", "warehouse")
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_tables(folder, {})
    return str(folder)


@pytest.mark.parametrize("name", sorted(set(REPORT_NAMES) - {"policies_ending_soon"}))
def test_report_scans_master_table_once(spark, awkward_dir, plan_of, name):
    plan = plan_of(READING_QUERIES[name](spark, awkward_dir))

    assert plan.count("ReadSchema") == 1
    assert "Join" not in plan


def test_detects_unpartitioned_windows(spark, plan_of):
    global_row_number_df = spark.range(9).selectExpr(
        "row_number() OVER (ORDER BY id DESC)"
    )
    global_sum_df = spark.range(9).selectExpr("sum(id) OVER ()")
    partitioned_rank_df = spark.range(9).selectExpr(
        "rank() OVER (PARTITION BY id ORDER BY id)"
    )

    assert find_unscalable_operators(
        plan_of(global_row_number_df)
    ) and find_unscalable_operators(plan_of(global_sum_df))
    assert not find_unscalable_operators(plan_of(partitioned_rank_df))


def test_report_prunes_unused_columns(spark, awkward_dir, plan_of):
    plan = plan_of(READING_QUERIES["top_customers"](spark, awkward_dir))

    scanned_columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert scanned_columns == [
        "record_id",
        "customer_id",
        "customer_name",
        "premium_amt_paid_tilldate",
    ]


def test_policy_end_date_filter_is_pushed_down(spark, awkward_dir, plan_of):
    plan = plan_of(READING_QUERIES["policies_ending_soon"](spark, awkward_dir))

    assert "GreaterThanOrEqual(policy_end_dt,2025-01-01)" in plan


def test_ingest_does_not_shuffle_file_contents(spark, tmp_path, plan_of):
    feeds = inspect_feeds(
        LandingFolder(spark, write_files(tmp_path, RAW_FILES)).pieces()
    )

    post_read_plan, _ = plan_of(combine_in_load_order(feeds), "simple").split(
        "MapInArrow"
    )

    assert "Exchange" not in post_read_plan


def test_ingest_merges_only_duplicate_columns_per_row(spark, tmp_path, plan_of):
    feeds = inspect_feeds(
        LandingFolder(spark, write_files(tmp_path, RAW_FILES)).pieces()
    )

    per_row_plan, _ = plan_of(combine_in_load_order(feeds), "simple").split("Generate")

    assert set(re.findall(r"transform\((\w+)#", per_row_plan)) - {"other_places"} == {
        "shared_places"
    }


@pytest.mark.parametrize(("stage", "shuffles"), [(clean, 1), (standardize, 0)])
def test_wide_schema_codegen_stays_under_jit_limit(
    spark, awkward_dir, plan_of, stage, shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    result_df = stage(session.read.parquet(f"{awkward_dir}/combined_feed.parquet"))

    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(result_df, "codegen"))

    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
    assert plan_of(result_df, "simple").count("Exchange") == shuffles

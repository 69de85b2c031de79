"""Shared test fixtures, including the Spark session and data directories."""

import os
import re
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame
from duebook.sources.tables import Table
from tests.support.awkward import write_edge_case_tables
from tests.support.plans import find_unscalable_operators


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session with a time zone far from UTC, to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-XX:+UseParallelGC -Dderby.system.home={base_dir}",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """A directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds the data folder sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A small directory of edge-case data: nulls, ties, duplicates, extremes and malformed text."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def only_plans_fit_for_scale(monkeypatch):
    """Fail if the plan of a table write, checkpoint or ``toArrow`` has unscalable operators."""

    def add_plan_check(cls, method_name, df_arg_index):
        original_method = getattr(cls, method_name)

        def wrapper(*args, **kwargs):
            plan = args[df_arg_index]._jdf.queryExecution().sparkPlan().toString()
            assert not find_unscalable_operators(plan), plan
            return original_method(*args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    add_plan_check(Table, "_write", df_arg_index=1)
    add_plan_check(DataFrame, "checkpoint", df_arg_index=0)
    add_plan_check(DataFrame, "toArrow", df_arg_index=0)


@pytest.fixture
def scans(monkeypatch):
    """A list recording the columns and format of each file scan in a write, checkpoint or collect."""
    recorded_scans = []

    def record_scans(cls, method_name, df_arg_index):
        original_method = getattr(cls, method_name)

        def wrapper(*args, **kwargs):
            plan = args[df_arg_index]._jdf.queryExecution().optimizedPlan().toString()
            recorded_scans.extend(re.findall(r"\bRelation (\[.*)", plan))
            return original_method(*args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    record_scans(Table, "_write", df_arg_index=1)
    record_scans(DataFrame, "checkpoint", df_arg_index=0)
    record_scans(DataFrame, "collect", df_arg_index=0)
    return recorded_scans


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's query plan as text."""

    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Return a context manager that injects and expects a crash between table write and publish."""

    @contextmanager
    def simulate_crash(table_name):
        original_publish = Table.publish

        def publish_or_raise(table, version):
            if table.folder.removesuffix("/main").endswith(f"/{table_name}"):
                raise RuntimeError("simulated crash")
            original_publish(table, version)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(Table, "publish", publish_or_raise)
            yield

    return simulate_crash

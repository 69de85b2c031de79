"""Tests that table writes are atomic, are idempotent per batch and preserve earlier versions."""

from types import SimpleNamespace

import pytest

from duebook import runtime
from duebook.errors import DuebookError, IntegrityError, MissingInputError
from duebook.sources.tables import Batch, Table, store_issues
from tests.support.rows import collect_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/numbers")


def ids(df):
    return [value for (value,) in collect_sorted_tuples(df, "id")]


def test_read_fails_on_missing_table(table):
    with pytest.raises(MissingInputError):
        table.read()


def test_table_can_be_overwritten_from_its_own_snapshot(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()

    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    table.append(spark.range(1))

    assert ids(table.read()) == [0, 10, 11]
    assert ids(snapshot_df) == [0, 1]


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(2))

    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(9).selectExpr("IF(id = 7, raise_error('broken row'), id) AS id")
        )

    assert ids(table.read()) == [0, 1]


def test_append_is_idempotent_per_batch(spark, table):
    for batch in [Batch("feed", 0), Batch("feed", 1), Batch("other"), Batch("feed", 0)]:
        table.append(spark.range(1), batch)

    assert table.read().count() == 3


def test_publish_fails_on_concurrent_write_conflict(spark, table):
    draft = table.draft(spark.range(1))
    table.replace(spark.range(5, 6))

    with pytest.raises(FileExistsError):
        table.publish(draft)
    assert ids(table.read()) == [5]


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(spark.range(1))

    with pytest.raises(IntegrityError):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_replace_partitions_preserves_files_in_other_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="part")
    table.replace(spark.range(6).selectExpr("id", "id % 3 AS part"))
    untouched_files = {path for path in table.read().inputFiles() if "part=2" in path}

    table.replace_partitions(spark.range(9, 10).selectExpr("id", "0L AS part"), [0, 1])

    assert collect_sorted_tuples(table.read()) == [(2, 2), (5, 2), (9, 0)]
    assert untouched_files < set(table.read().inputFiles())


def test_unused_folders_excludes_current_and_uncommitted_loads(spark, table):
    table.replace(spark.range(1))
    [replaced_dir] = table.current().folders
    table.replace(spark.range(2))
    table.append(spark.range(3))
    table.draft(spark.range(4))

    assert table.unused_folders() == [f"{table.folder}/{replaced_dir}"]


def test_issue_table_is_created_on_first_issue_and_cleared_when_resolved(spark, table):
    store_issues(spark.range(0), table.folder)
    assert not table.exists()

    store_issues(spark.range(2), table.folder)
    assert ids(table.read()) == [0, 1]

    store_issues(spark.range(0), table.folder)
    assert ids(table.read()) == []


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=spark_context
    )

    assert runtime.new_work_folder(configured_session, "job").startswith("/shared/job-")
    with pytest.raises(DuebookError, match="spark.checkpoint.dir"):
        runtime.new_work_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "job"
        )

"""Test landing folder ingestion: all files are listed and chunked reads preserve their rows."""

import json
from dataclasses import replace

import pyarrow as pa
import pytest

from duebook.sources import listing
from duebook.sources.archive import unpack_archive
from duebook.sources.landing import CHUNK_BYTES, LandingFolder
from duebook.staging import files
from duebook.staging.cleaning import clean
from duebook.staging.export import deep_clean
from duebook.staging.ingest import (
    combine_feeds,
    combine_in_load_order,
    inspect_feeds,
    read_raw_rows,
)
from tests.support import plain_rules as plain
from tests.support.rows import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    collect_sorted_tuples,
    write_files,
)


def inspect_landing_folder(spark, folder, piece_bytes=CHUNK_BYTES):
    return inspect_feeds(LandingFolder(spark, folder, piece_bytes).pieces())


@pytest.mark.parametrize("piece_bytes", [5, 700])
def test_chunked_reads_preserve_rows(spark, awkward_dir, tmp_path, piece_bytes):
    archive = read_rows(awkward_dir, "feed_files")
    folder = write_files(
        tmp_path, {file["source_file"]: file["content"] for file in archive}
    )

    feeds = inspect_landing_folder(spark, folder, piece_bytes)

    assert feeds.rows.filter("piece > 2").count() > 10
    assert collect_sorted_tuples(
        files.build_file_report(feeds.rows), "source_file", "status"
    ) == [
        (file["source_file"], file["status"]) for file in plain.parse_csv_files(archive)
    ]
    row_ids_df = combine_in_load_order(feeds).select("source_file", "row_no", "row_id")
    raw_df = read_raw_rows(feeds).join(row_ids_df, ["source_file", "row_no"])
    columns = ["source_file", "row_no", "header", "cells"]
    assert_same_rows(
        raw_df.orderBy("source_file", "row_id").select(columns),
        [{name: row[name] for name in columns} for row in plain.ingest_rows(archive)],
        ordered=True,
    )


@pytest.mark.parametrize("entries_per_task", [0, 250, 50_000])
def test_lists_all_csv_files_regardless_of_entries_per_task(
    spark, tmp_path, monkeypatch, entries_per_task
):
    monkeypatch.setattr(listing, "_ENTRIES_PER_TASK", entries_per_task)
    paths = [".a.csv", "_b/c d.csv", "e.csv/f/g/10:30.csv", "e.csv/h/i.csv"]
    folder = write_files(
        tmp_path, dict.fromkeys([*paths, "notes.txt"], "id") | {"z.csv": ""}
    )

    files_df = LandingFolder(spark, folder).files()

    assert collect_sorted_tuples(files_df, "source_file", "size") == [
        *((path, 2) for path in paths),
        ("z.csv", 0),
    ]


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    note = 'a "made-up" note,\n' * 50_000
    escaped_note = note.replace('"', '""')
    folder = write_files(tmp_path, {"a.csv": f'id,note\n1,"{escaped_note}"\n2,short\n'})
    note_expr = "get_json_object(other_columns, '$.note')"

    for chunk_bytes in (100_000, 10_000_000):
        combined_df = combine_feeds(inspect_landing_folder(spark, folder, chunk_bytes))
        assert collect_sorted_tuples(combined_df, "id", note_expr) == [
            ("1", note),
            ("2", "short"),
        ]


def test_rejects_unclosed_quote_without_buffering_entire_file(spark, tmp_path):
    folder = write_files(tmp_path, {"torn.csv": 'id\n"1\n' + "2\n" * 10_000})

    feeds = inspect_landing_folder(spark, folder, piece_bytes=1000)

    assert collect_sorted_tuples(feeds.rows, "status", "span.bytes <= 1000") == [
        ("unclosed_quote", True)
    ]


def test_skips_non_utf8_and_missing_files(spark, tmp_path):
    folder = write_files(
        tmp_path, {"good.csv": "name\nA\n", "latin.csv": b"name\nRen\xe9e\n"}
    )
    landing = LandingFolder(spark, folder)
    missing_file_df = spark.sql("SELECT 'vanished.csv', now(), 9L")

    feeds = inspect_feeds(landing.pieces(landing.files().union(missing_file_df)))

    assert collect_sorted_tuples(
        files.build_file_report(feeds.rows), "source_file", "status"
    ) == [
        ("good.csv", "readable"),
        ("latin.csv", "not_utf8"),
        ("vanished.csv", "gone"),
    ]


def test_fails_if_file_is_modified_during_load(spark, tmp_path):
    feeds = inspect_landing_folder(
        spark, write_files(tmp_path, {"a.csv": "id\n1\n2\n"})
    )
    write_files(tmp_path, {"a.csv": "id\n123\n"})

    with pytest.raises(Exception, match="a.csv changed while it was being loaded"):
        combine_feeds(feeds).collect()


def test_partitions_are_balanced_despite_skewed_file_sizes(spark, tmp_path):
    small_files = {f"day{day}.csv": "id\n" + "1\n" * 100 for day in range(1, 21)}
    folder = write_files(tmp_path, small_files | {"day0.csv": "id\n" + "1\n" * 6000})
    feeds = inspect_feeds(replace(LandingFolder(spark, folder, 200).pieces(), tasks=4))

    partition_ids_df = combine_in_load_order(feeds).selectExpr(
        "spark_partition_id() AS task"
    )

    sizes = [
        size
        for (size,) in collect_sorted_tuples(
            partition_ids_df.groupBy("task").count(), "count"
        )
    ]
    assert sizes == pytest.approx([2000] * 4, abs=100)


def test_cleaning_is_independent_of_other_files_in_batch(spark, tmp_path):
    header = "Customer First Name,Customer Middle Name,Next Premium Dt,Payment Date\n"
    target_file = {
        "a.csv": f"{header}Ann,Marie,1/1/2024,1/11/2024\nAnn,Marie,1/1/2024,2024-01-11\n"
    }
    other_files = {
        "junk.csv": ",".join(f"a{i}" for i in range(1000)) + "\n1\n",
        "paid.csv": "Customer ID,Actual Premium Paid Dt,Days Delay\n1,1/1/2024,5\n",
    }

    single_file_df, multi_file_df = (
        combine_in_load_order(
            inspect_landing_folder(
                spark, write_files(tmp_path / str(len(contents)), contents)
            )
        )
        for contents in (target_file, target_file | other_files)
    )

    assert len(multi_file_df.columns) < 20
    multi_file_df = multi_file_df.filter("source_file = 'a.csv'")
    columns = ["row_no", "days_delay", "row_hash"]
    assert collect_sorted_tuples(
        clean(multi_file_df), *columns
    ) == collect_sorted_tuples(clean(single_file_df), *columns)
    assert collect_sorted_tuples(clean(multi_file_df), "days_delay") == [(10,)]
    assert collect_sorted_tuples(deep_clean(multi_file_df), "customer_name") == [
        ("Ann Marie",)
    ]


def test_deduplication_considers_unmapped_columns(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": "Customer ID,Note,Other\n1,a,\n1,b,\n1,b,\n"}
    )

    cleaned_rows = collect_dicts(
        clean(combine_feeds(inspect_landing_folder(spark, folder))).orderBy("row_no")
    )

    assert [
        (row["customer_id"], json.loads(row["other_columns"])) for row in cleaned_rows
    ] == [
        ("1", {"note": "a", "other": None}),
        ("1", {"note": "b", "other": None}),
    ]


def test_coalesces_unnamed_and_duplicate_columns_in_short_and_duplicate_rows(
    spark, tmp_path
):
    # Synthetic files with deliberately malformed headers and rows.
    header = 'Cust ID,,"No,te",REGION,?,Note,cust_id,Region ,Batch Date,City\n'
    contents = {
        "north/a.csv": header
        + ' 1 ,x,"a,b",NONE,y,c,2,west,d, e\n'
        + "NA,,,,y,c,2\n" * 2
        + ",\n",
        "north/b.csv": "City\n",
        "north/c.csv": "City,\nnull,z\n",
    }

    combined_df = combine_feeds(
        inspect_landing_folder(spark, write_files(tmp_path, contents))
    )

    assert collect_sorted_tuples(
        combined_df,
        "source_file",
        "row_no",
        "cust_id",
        "region",
        "city",
        "other_columns",
    ) == [
        ("north/a.csv", 1, "1", "west", " e", '{"":"x","note":"a,b","batch_date":"d"}'),
        ("north/a.csv", 2, "2", "north", None, '{"":"y","note":"c","batch_date":null}'),
        ("north/a.csv", 3, "2", "north", None, '{"":"y","note":"c","batch_date":null}'),
        (
            "north/a.csv",
            4,
            None,
            "north",
            None,
            '{"":null,"note":null,"batch_date":null}',
        ),
        ("north/c.csv", 1, None, "north", None, '{"":"z"}'),
    ]


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    archive_df = spark.createDataFrame(
        pa.table({"source_file": ["../escaped.csv"], "content": ["x"]})
    )

    with pytest.raises(Exception, match="outside the landing folder"):
        unpack_archive(archive_df, f"{tmp_path}/landing")
    assert not (tmp_path / "escaped.csv").exists()

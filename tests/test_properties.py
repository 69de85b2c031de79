"""Property tests: stages are idempotent and results are independent of input partitioning."""

import itertools
import random

import pyarrow as pa
import pytest

from duebook.catalog import get_all_queries
from duebook.functions import text
from duebook.runtime import checkpointed
from duebook.sources import inputs
from duebook.sources.archive import archive_to_chunks
from duebook.staging import files
from duebook.staging.canonical import standardize, standardize_country
from duebook.staging.cleaning import CAPITALISED_COLUMNS, clean
from tests.support import plain_rules as plain
from tests.support.awkward import NBSP, TABLE_TYPES
from tests.support.rows import (
    arrow_table,
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)


def generate_all_strings(alphabet, max_length):
    sizes = range(max_length + 1)
    return [
        "".join(chars)
        for size in sizes
        for chars in itertools.product(alphabet, repeat=size)
    ]


def test_csv_parsing_matches_reference_parser(spark):
    rng, alphabet = random.Random(5), 'a,"\r\n'
    random_csvs = [
        "a,b,c,d\n" + "".join(rng.choices(alphabet, k=20)) for _ in range(3000)
    ]
    archive = [
        {"source_file": f"{index}.csv", "content": content}
        for index, content in enumerate(generate_all_strings(alphabet, 6) + random_csvs)
    ]
    chunks_df = archive_to_chunks(
        spark.createDataFrame(arrow_table(archive, TABLE_TYPES["feed_files"]))
    )

    parsed_df = files.explode_rows(files.extract_readable_bodies(chunks_df))

    assert collect_sorted_tuples(
        files.inspect_chunks(chunks_df), "source_file", "status"
    ) == [
        (file["source_file"], file["status"]) for file in plain.parse_csv_files(archive)
    ]
    columns = ["source_file", "row_no", "header", "cells"]
    expected = [
        {name: row[name] for name in columns} for row in plain.ingest_rows(archive)
    ]
    assert_same_rows(parsed_df.select(columns), expected)


def test_trim_and_title_case_fast_paths_match_reference(spark):
    values = generate_all_strings(
        f"aB1 '~_\t{NBSP}\N{LATIN SMALL LETTER E WITH ACUTE}", 4
    )
    df = spark.createDataFrame(pa.table({"value": values}))

    actual = collect_sorted_tuples(
        df, "value", text.trimmed("value"), text.title_cased("value")
    )

    assert actual == [
        (value, value.strip(), plain.to_title_case(value)) for value in sorted(values)
    ]


@pytest.mark.parametrize("step", [standardize, standardize_country])
def test_standardization_is_idempotent(spark, sample_dir, step):
    first_pass_df = step(inputs.combined_feed(spark, sample_dir))

    assert_same_rows(step(first_pass_df), collect_dicts(first_pass_df))


def test_clean_is_idempotent_except_for_new_null_placeholders(spark, sample_dir):
    # "NONE" is not a null placeholder, but title-casing turns it into "None", which is.
    has_new_placeholder = f"'None' IN ({', '.join(CAPITALISED_COLUMNS)})"
    cleaned_df = checkpointed(clean(inputs.combined_feed(spark, sample_dir)))
    stable_df = cleaned_df.filter(f"({has_new_placeholder}) IS NOT TRUE")

    assert stable_df.count() > 0.95 * cleaned_df.count()
    assert_same_rows(clean(stable_df), collect_dicts(stable_df))


@pytest.mark.parametrize("name", ["audit_sample", "top_customers"])
def test_query_result_is_independent_of_master_partitioning(
    spark, sample_dir, tmp_path, name
):
    repartitioned_df = inputs.policy_records(spark, sample_dir).repartition(13, "city")
    repartitioned_df.sortWithinPartitions("dob").write.parquet(
        f"{tmp_path}/policy_records.parquet"
    )
    query = get_all_queries()[name]

    assert_same_rows(
        query(spark, str(tmp_path)), collect_dicts(query(spark, sample_dir))
    )

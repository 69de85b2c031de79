"""Test that source mixing meets its targets, respects the upsampling cap and is deterministic."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from duebook.llm import queries
from duebook.llm.mixing import MixtureConfig, mix_sources, named_weights, plan_mix
from duebook.llm.recipe import MIXTURE_CONFIG
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    add_colliding_columns,
)
from tests.support.rows import collect_dicts, read_rows, collect_sorted_tuples


def test_sample_mixture_approximates_source_targets(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    word_counts = {row["doc_id"]: len(row["text"].encode().split()) for row in rows}

    actual = collect_dicts(queries.mixed_words(spark, sample_dir))

    assert sorted((row["doc_id"], row["size"]) for row in actual) == sorted(
        word_counts.items()
    )
    targets = {row["source"]: row["target"] for row in actual}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(word_counts.values()))
    for source, target in targets.items():
        source_rows = [row for row in actual if row["source"] == source]
        max_stddev = sum(row["size"] ** 2 for row in source_rows) ** 0.5 / 2
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, abs=3 * max_stddev
        )
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )


def test_copies_match_sampling_rate_regardless_of_partitioning(spark):
    docs_df = spark.range(9000).selectExpr("id AS doc_id", "string(id % 3) AS source")
    config = MixtureConfig(named_weights({"0": 2.7, "1": 0.3}))

    baseline_rows, repartitioned_rows = (
        collect_sorted_tuples(
            mix_sources(df, config, lit(5)), "source", "copy", "doc_id"
        )
        for df in (docs_df, docs_df.repartition(5))
    )

    assert baseline_rows == repartitioned_rows
    assert Counter(row[:2] for row in baseline_rows) == {
        ("0", 0): 3000,
        ("0", 1): 3000,
        ("0", 2): pytest.approx(2100, abs=80),
        ("1", 0): pytest.approx(900, abs=80),
    }


def test_mixes_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "w " * 500_000), (3, "twice"), (3, "twice")]
    docs_df = add_colliding_columns(documents(spark, rows), "copy")

    mixed_rows = collect_dicts(
        mix_sources(docs_df, MixtureConfig(named_weights({None: 1}), budget=2)).drop(
            "text"
        )
    )

    assert Counter(row["doc_id"] for row in mixed_rows) == {1: 2, 2: 2, None: 2, 3: 4}
    assert_colliding_columns_preserved(mixed_rows)


def test_duplicate_rows_are_reported_separately_within_upsampling_cap(spark, tmp_path):
    rows = [(1, "a b c", None, "few")] * 3 + [
        (None, "d", None, "few"),
        (None, "e", None, "few"),
    ]
    docs_df = documents(spark, [*rows, (2, "w " * 100, None, "many")])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    result_df = queries.mixed_words(spark, str(tmp_path)).filter("source = 'few'")

    assert (
        collect_sorted_tuples(result_df, "doc_id", "size", "taken")
        == [(None, 1, 2)] * 2 + [(1, 3, 6)] * 3
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(mix_sources(documents(spark, []), MIXTURE_CONFIG)) == []

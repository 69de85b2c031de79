"""Test that the Chosen Path similarity join matches a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm.chosen_path import ChosenPath
from duebook.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from duebook.llm.shingles import compute_minhash_sketches
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    add_colliding_columns,
)
from tests.llm.similarity import compute_clusters_and_degrees
from tests.support.rows import collect_dicts, collect_sorted_tuples


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def corpus():
    """Return near-duplicates, a chain, texts sharing a passage, a threshold tie and edge cases."""
    near_duplicates = [
        replace_random_words(generate_text("crowd", 200), 1 + seed % 4, seed)
        for seed in range(90)
    ]
    chain = [
        " ".join(generate_text("chain", 200).split()[start : start + 100])
        for start in range(0, 80, 8)
    ]
    partial_overlaps = [
        f"{generate_text('passage', 50)} {generate_text(seed, 50)}"
        for seed in range(60)
    ]
    threshold_cases = [
        generate_text("tie", 44),
        generate_text("tie", 54),
        generate_text("tie", 35),
    ]
    long_text = generate_text("long", 40_000)
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "one two",
        long_text,
        replace_random_words(long_text, 300, 1),
    ]
    rows = list(
        enumerate(
            near_duplicates
            + chain
            + partial_overlaps
            + threshold_cases
            + edge_cases
            + [near_duplicates[0]] * 40
        )
    )
    return [
        *rows,
        rows[100],
        (None, chain[0]),
        (None, "nameless"),
        (0, "an id that is taken"),
    ]


def expected_clusters(rows):
    return compute_clusters_and_degrees(
        [doc_id for doc_id, _ in rows], [shingles(text) for _, text in rows]
    )


def test_clusters_and_degrees_match_brute_force(spark):
    docs_df = add_colliding_columns(documents(spark, corpus()), "class_id", "sketch")

    assert Counter(
        collect_sorted_tuples(cluster_similar_documents(docs_df))
    ) == Counter(expected_clusters(corpus()))


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        *[(3, replace_random_words(text, 1, 1))] * 2,
        (7, None),
        (8, ""),
        (9, "x"),
    ]

    deduplicated_rows = collect_dicts(
        drop_near_duplicates(add_colliding_columns(documents(spark, rows)))
    )

    assert sorted((row["doc_id"], row["text"]) for row in deduplicated_rows) == [
        rows[1],
        rows[3],
        rows[5],
    ]
    assert_colliding_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_clusters(spark):
    assert collect_dicts(cluster_similar_documents(documents(spark, []))) == []


def test_minhash_match_rate_estimates_jaccard_similarity():
    texts = [
        generate_text(seed, num_words) for seed in range(300) for num_words in (84, 104)
    ]

    _, sketches = compute_minhash_sketches(pa.array(texts), 5)

    match_counts = (sketches[::2] == sketches[1::2]).sum(axis=1)
    assert np.mean(match_counts) == pytest.approx(0.8 * 128, abs=1)
    assert np.std(match_counts) == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.15)
    assert match_counts.min() >= ChosenPath().least_agreement


def test_deeper_runs_need_more_repetitions_to_reach_recall():
    chosen_path = ChosenPath()

    shallow_runs, deep_runs = (
        [depth] * (1 + chosen_path.runs_to_add([depth])) for depth in (2, 10)
    )

    assert len(shallow_runs) < len(deep_runs)
    assert (
        chosen_path.recall_after(deep_runs)
        >= chosen_path.recall
        > chosen_path.recall_after(deep_runs[1:])
    )

"""Test substring deduplication with sharded suffix arrays against brute-force window counting."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby, pairwise
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import queries, suffix_array
from duebook.llm.repeats import annotate_repeats, remove_repeats
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support.rows import collect_dicts, read_rows, collect_sorted_tuples


def reference_remove_repeats(texts, width):
    """Yield each text's removed spans and remaining bytes by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_hashes_by_text = [
        [hash(data[start : start + width]) for start in range(len(data) - width + 1)]
        for data in encoded_texts
    ]
    counts = Counter(
        window_hash for hashes in window_hashes_by_text for window_hash in hashes
    )
    for data, hashes in zip(encoded_texts, window_hashes_by_text):
        removed_mask = np.zeros(len(data), bool)
        for start in (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            removed_mask[start : start + width] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.item)
            if is_removed
        )
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        yield spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes()


def assert_removals_match_reference(actual_rows, input_rows, width):
    expected = reference_remove_repeats([text for _, text in input_rows], width)
    assert Counter(
        (
            row["doc_id"],
            tuple(tuple(span.values()) for span in row["spans"]),
            row["kept"],
        )
        for row in actual_rows
    ) == Counter((doc_id, *result) for (doc_id, _), result in zip(input_rows, expected))


@pytest.mark.parametrize("suffixes_per_wave", [0, 10**9])
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab", b"abaab", b"\xff"]),
        min_size=1,
        max_size=60,
    )
)
def test_suffix_array_and_lcp_match_naive_sort(suffixes_per_wave, parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)

    with patch.object(suffix_array, "_SUFFIXES_PER_WAVE", suffixes_per_wave):
        suffix_starts = suffix_array.build_suffix_array(data)

    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_starts] == suffixes
    assert suffix_array.compute_permuted_lcp(data, suffix_starts)[
        suffix_starts
    ].tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *suffixes])
    ]


def test_sample_removals_match_reference(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    expected = reference_remove_repeats([row["text"] for row in rows], 200)
    sizes = [len(row["text"].encode()) for row in rows]

    assert collect_sorted_tuples(queries.repeated_bytes(spark, sample_dir)) == [
        (
            row["doc_id"],
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for row, size, (spans, remaining_bytes) in zip(rows, sizes, expected)
    ]


def test_edge_case_and_boundary_removals_match_reference(spark):
    at_threshold = generate_text(1, 60)[:200]
    below_threshold = generate_text(2, 60)[:199]
    text_to_split = generate_text(3, 60)[:300]
    long_text = f"{generate_text(4, 30_000)} {generate_text(5, 40)} {generate_text(6, 30_000)} {generate_text(5, 40)}"
    texts = [
        None,
        "",
        at_threshold,
        f"<{at_threshold}>",
        f"({below_threshold})",
        f"[{below_threshold}]",
        text_to_split[:150],
        text_to_split[150:],
        text_to_split,
        "a" * 200,
        "b" * 201,
        f"x{'cd' * 5000}y",
        long_text,
        generate_text(7, 40, "ru"),
    ]
    rows = [
        *enumerate(texts),
        (13, texts[13]),
        (None, f"é{at_threshold}"),
        (2, generate_text(8, 60)),
    ]

    actual_rows = collect_dicts(
        annotate_repeats(add_colliding_columns(documents(spark, rows), "spans", "KEPT"))
    )

    assert_removals_match_reference(actual_rows, rows, 200)
    assert_colliding_columns_preserved(actual_rows)


def test_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(1, 60)
    rows = [
        (1, f"a{passage}é!"),
        (2, f"b{passage}è?"),
        (3, f" {passage}"),
        (4, None),
        (5, " "),
    ]

    deduplicated_df = remove_repeats(
        add_colliding_columns(documents(spark, rows), "kept")
    )

    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "kept") == [
        (1, "a!", "mine"),
        (2, "b?", "mine"),
        (4, None, "mine"),
        (5, " ", "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(annotate_repeats(documents(spark, []))) == []

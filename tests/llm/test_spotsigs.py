"""Test SpotSigs signatures against a pure-Python reference, and matching against brute force."""

import random
import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import array, expr, sort_array

from duebook.llm.spotsigs import (
    SpotSigs,
    fingerprint,
    jaccard_similarity,
    cluster_near_duplicates,
)
from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.llm.similarity import compute_clusters_and_degrees
from tests.support.rows import collect_dicts, collect_sorted_tuples


def plain_signatures(text, spotsigs=SpotSigs()):
    words = ["", *re.findall(r"[^\W_]+", (text or "").lower())]
    excluded_words = {"", *spotsigs.anchors, *spotsigs.stop_words}
    content_words, chain_starts = [], []
    for word in words:
        if word == "" or word in spotsigs.anchors:
            chain_starts.append((word, len(content_words)))
        if word not in excluded_words:
            content_words.append(word)
    anchor_positions = [pos for _, pos in chain_starts]
    for start, end in pairwise(anchor_positions):
        if end - start >= spotsigs.long_stretch:
            chain_starts += [("", pos) for pos in range(start, end)]
    if (
        len(anchor_positions) == 1
        or len(content_words) - anchor_positions[-1] >= spotsigs.long_stretch
    ):
        chain_starts += [
            ("", pos) for pos in range(anchor_positions[-1], len(content_words) + 1)
        ]
    step = spotsigs.distance
    chain_span = spotsigs.distance * spotsigs.chain
    return {
        (anchor, *content_words[pos + step - 1 : pos + chain_span : step])
        for anchor, pos in chain_starts
    }


def test_chains_skip_stop_words(spark):
    text = "At a rally to kick off a weeklong campaign for the South Carolina primary"
    chains = [
        "'', 'rally', 'kick'",
        "'a', 'rally', 'kick'",
        "'a', 'weeklong', 'campaign'",
        "'the', 'south', 'carolina'",
    ]
    expected = sort_array(array(*(expr(f"xxhash64({chain})") for chain in chains)))

    assert (
        documents(spark, [(1, text)])
        .select(SpotSigs().signatures() == expected)
        .first()[0]
    )


@pytest.mark.parametrize("spotsigs", [SpotSigs(), SpotSigs(distance=2, chain=3)])
def test_jaccard_similarity_and_fingerprint_equality_match_reference(spark, spotsigs):
    text = generate_text(1, 300)
    long_text = generate_text(2, 100_000)
    pairs = [
        (text, replace_random_words(text, 20, 1)),
        (text, text.upper()),
        (text, generate_text(3, 300)),
        (None, ""),
        ("?", "word"),
        (generate_text(1, 50, "ru"), generate_text(1, 40, "ru")),
        (long_text, f"{long_text} the end"),
    ]
    docs_df = documents(spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)])
    left = spotsigs.signatures("text")
    right = spotsigs.signatures("lang")

    result_df = docs_df.select(
        "doc_id",
        jaccard_similarity(left, right),
        fingerprint(left) == fingerprint(right),
    )

    signature_sets = [
        [plain_signatures(text, spotsigs) for text in pair] for pair in pairs
    ]
    assert collect_sorted_tuples(result_df) == [
        (doc_id, pytest.approx(len(a & b) / len(a | b)), a == b)
        for doc_id, (a, b) in enumerate(signature_sets)
    ]


def test_long_spans_without_anchors_contribute_to_similarity(spark):
    text, other_text = (" ".join(f"{prefix}{i}" for i in range(200)) for prefix in "xy")
    pairs = [
        (text, f"{text} the end"),
        (text, f"the {text}"),
        (
            f"same opening {text} the same ending",
            f"same opening {other_text} the same ending",
        ),
    ]
    docs_df = documents(spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)])
    similarity_col = jaccard_similarity(
        SpotSigs().signatures("text"), SpotSigs().signatures("lang")
    )

    similarities = dict(collect_sorted_tuples(docs_df.select("doc_id", similarity_col)))

    assert similarities[0] > 0.9 and similarities[1] > 0.9 and similarities[2] < 0.1


@pytest.mark.parametrize("threshold, variety", [(0.5, 38), (0.8, 14)])
def test_pruning_preserves_pairs_near_threshold(spark, threshold, variety):
    rng = random.Random(threshold)
    chains = [f"the left{i} right{i}" for i in range(variety)]
    samples = (rng.sample(chains, rng.randint(3, 9)) for _ in range(250))
    texts = [" ".join(["same opening", *sample]) for sample in samples]

    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)), threshold)

    expected = compute_clusters_and_degrees(
        range(len(texts)), [*map(plain_signatures, texts)], threshold
    )
    assert 20 < len({cluster_id for _, cluster_id, _ in expected}) < len(texts) - 20
    assert collect_sorted_tuples(clusters_df) == [row[:2] for row in expected]


def test_empty_input_returns_no_clusters(spark):
    assert collect_dicts(cluster_near_duplicates(documents(spark, []))) == []

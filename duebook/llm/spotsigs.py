"""SpotSigs fingerprinting and near-duplicate detection.

Implements Theobald, Siddharth and Paepcke, "SpotSigs: Robust and Efficient Near Duplicate
Detection in Large Web Collections" (SIGIR 2008). A signature combines an anchor (a very common
word in natural prose) with the chain of content words that follows it. Menus and advertisements
have few anchors, so a fingerprint captures a page's main content rather than its boilerplate.

Only built-in Spark functions are used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    expr,
    lpad,
    size,
    transform,
    xxhash64,
)

from duebook.functions.sql import literal_list, aliased_columns, quoted, with_bindings
from duebook.llm.frames import TASK_PARTITION_KEY, checkpoint_and_release
from duebook.operators.components import connected_components
from duebook.operators.joins import (
    hot_among,
    salted_join,
    broadcast_or_salted_join,
    with_group_minimum,
)

# The articles, demonstratives and auxiliary verbs of English, German, French and Spanish.
ANCHORS = (
    *"a an the this that is are was were be been has have had can will would do does did".split(),
    *"der die das den dem des ein eine einen ist sind war hat haben wird werden".split(),
    *"le la les un une du ce est sont était ont".split(),
    *"el los las una del al es son era fue ha han".split(),
)

# The most common conjunctions, prepositions and pronouns of the same languages, skipped in chains.
STOP_WORDS = (
    *"and or but not of to in on at by for from with as it he she they we you".split(),
    *"und oder nicht in im von zu mit auf für sich es er sie".split(),
    *"et ou ne pas de à au en dans par pour sur avec que qui il elle se".split(),
    *"y o no de en con por para que se su lo".split(),
)

# Prevents floating-point error from rounding a product past its exact integer value.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Signature settings: take ``chain`` content words after an anchor, with step ``distance``."""

    anchors: Sequence[str] = ANCHORS
    stop_words: Sequence[str] = STOP_WORDS
    distance: int = 1
    chain: int = 2
    long_stretch: int = 20

    def signatures(self, column: str = "text") -> Column:
        """Return the sorted, distinct 64-bit signatures of a text, without truncating it.

        Words are lowercased runs of letters and digits. The start of the text counts as an anchor,
        so the set is never empty; null and all texts without words share the same set. A chain also
        starts at every content word in an unanchored span of at least ``long_stretch`` content
        words, and in a text with no anchor words. Chains are cut short at the end of the text.
        """
        common_words = literal_list(["", *self.anchors, *self.stop_words])
        anchors = literal_list(self.anchors)
        text = f"lower(coalesce({quoted(column)}, ''))"

        def build_signature(anchor: str, offset: str) -> str:
            steps = (self.distance * i - 1 for i in range(1, self.chain + 1))
            chain_words = ", ".join(
                f"get(content, {offset} + {step})" for step in steps
            )
            return f"xxhash64({anchor}, {chain_words})"

        # The n-th common word, at index `at`, is preceded by `at - n` content words.
        chain_start = "struct(words[at] AS anchor, at - n AS passed)"
        spot = f"IF(n = 0 OR words[at] IN ({anchors}), {chain_start}, NULL)"
        anchored_sigs = (
            f"transform(spots, spot -> {build_signature('spot.anchor', 'spot.passed')})"
        )

        next_offset = "get(spots, n + 1).passed"
        span_length = f"coalesce({next_offset}, size(content)) - spot.passed"
        span_offsets = (
            f"sequence(spot.passed, coalesce({next_offset} - 1, size(content)))"
        )
        unanchored_sig = build_signature("''", "at")
        span_sigs = f"transform({span_offsets}, at -> {unanchored_sig})"
        span_fallback = f"IF(size(spots) = 1 OR {span_length} >= {self.long_stretch}, {span_sigs}, NULL)"
        fallback_sigs = (
            f"flatten(array_compact(transform(spots, (spot, n) -> {span_fallback})))"
        )
        signatures = with_bindings(
            f"sort_array(array_distinct(concat({anchored_sigs}, {fallback_sigs})))",
            words=rf"concat(array(''), regexp_extract_all({text}, r'[\p{{L}}\p{{M}}\p{{N}}]+', 0))",
            marks=f"transform(words, (word, at) -> IF(word IN ({common_words}), at, NULL))",
            content="filter(words, (word, at) -> marks[at] IS NULL)",
            spots=f"array_compact(transform(array_compact(marks), (at, n) -> {spot}))",
        )
        return expr(signatures)


def fingerprint(signatures: Column | str) -> Column:
    """Encode a signature set as a string, with 16 hex digits per signature."""
    return array_join(transform(signatures, lambda sig: lpad(F.hex(sig), 16, "0")), "")


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two signature sets."""
    return (size(left) + size(right)) / size(array_union(left, right)) - 1


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, spotsigs: SpotSigs = SpotSigs()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest id in its connected component.

    Documents are connected if the Jaccard similarity of their signatures is at least ``threshold``,
    with no false negatives. Members of each posting list in an inverted index are first compared
    with a representative, which connects large groups of near duplicates at linear cost. Only
    members still in different clusters, with enough signatures left to match, are then paired.

    Identical texts, repeated rows and texts without words count as duplicates. A row with a null id
    is clustered but never supplies the ``class_id``. Other columns are ignored, and empty input
    gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    doc_signatures = docs.select("doc_id", spotsigs.signatures().alias("signatures"))
    doc_nodes = checkpoint_and_release(
        doc_signatures.withColumn("node", xxhash64("signatures"))
    )
    signature_sets = checkpoint_and_release(
        doc_nodes.select("node", "signatures").distinct()
    )
    postings = checkpoint_and_release(_build_postings(signature_sets, threshold))

    initial_roots = connected_components(
        _filter_similar_pairs(
            _pair_with_representatives(postings), signature_sets, threshold
        )
    )
    cross_cluster_pairs = _filter_similar_pairs(
        _pair_across_clusters(postings, initial_roots, threshold),
        signature_sets,
        threshold,
    )
    roots = connected_components(initial_roots.union(cross_cluster_pairs))

    min_ids = doc_nodes.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    with_roots = min_ids.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = checkpoint_and_release(
        with_group_minimum(with_roots, "root", "first_id", "class_id")
    )
    clustered = salted_join(
        doc_nodes.drop("signatures"), clusters, ["node"], TASK_PARTITION_KEY
    )
    return clustered.select("doc_id", "class_id")


def _build_postings(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index with prefix filtering and length partitioning.

    Each set is indexed under its rarest signatures, in its own length partition and the next. Two
    similar sets share one of those signatures and are at most one partition apart. Signatures
    unique to one set count as the rarest but need no posting list. ``remaining`` counts the set's
    signatures from the indexed one onward.
    """
    exploded = signature_sets.selectExpr(
        "node", "size(signatures) AS length", "explode(signatures) AS signature"
    )
    shared_counts = checkpoint_and_release(
        exploded.groupBy("signature").count().filter("count > 1")
    )
    hot_keys = hot_among(shared_counts, ["signature"], "count")
    min_overlap = f"CAST(ceil({threshold - _TOLERANCE}D * length) AS INT)"
    prefix = f"slice(rarest, 1, greatest(size(rarest) - {min_overlap} + 1, 0))"
    partition = f"floor(ln(length) / {_TOLERANCE - math.log(threshold)}D)"
    return (
        salted_join(exploded, shared_counts, ["signature"], ["node"], "inner", hot_keys)
        .groupBy("node", "length")
        .agg(
            *aliased_columns(
                rarest="sort_array(collect_list(struct(count, signature))).signature"
            )
        )
        .selectExpr("*", f"posexplode({prefix}) AS (place, key)")
        .selectExpr(
            "node",
            "length",
            "size(rarest) - place AS remaining",
            f"explode(array(xxhash64(key, {partition}), xxhash64(key, {partition} + 1))) AS list",
        )
    )


def _pair_with_representatives(postings: DataFrame) -> DataFrame:
    """Pair each posting list member with the one that has the lowest share of rarer signatures."""
    aggregations = aliased_columns(
        other="max_by(node, remaining / length)", members="count(*)"
    )
    representatives = checkpoint_and_release(
        postings.groupBy("list").agg(*aggregations).filter("members > 1")
    )
    hot_keys = hot_among(representatives, ["list"], "members")
    pairs = salted_join(
        postings, representatives, ["list"], ["node"], "inner", hot_keys
    )
    return pairs.filter("node != other").select("node", "other")


def _pair_across_clusters(
    postings: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Pair members outside a posting list's largest cluster with members of its other clusters.

    In the posting list of the rarest signature two sets share, their overlap is bounded by the
    smaller ``remaining`` count. This bound also acts as a length filter.
    """
    with_roots = postings.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    multi_cluster_lists = (
        with_roots.groupBy("list", "root")
        .count()
        .groupBy("list")
        .agg(*aliased_columns(largest="max_by(root, count)", classes="count(*)"))
        .filter("classes > 1")
    )
    members = checkpoint_and_release(
        broadcast_or_salted_join(
            with_roots,
            checkpoint_and_release(multi_cluster_lists),
            ["list"],
            ["node"],
            "inner",
        )
    )
    minority_members = members.filter("root != largest").selectExpr(
        "list",
        "node AS other",
        *(f"{name} AS other_{name}" for name in ("root", "length", "remaining")),
    )
    max_overlap = "least(remaining, other_remaining)"
    can_match = f"{max_overlap} / (length + other_length - {max_overlap}) >= {threshold - _TOLERANCE}D"
    return (
        salted_join(members, minority_members, ["list"], ["node"], "inner")
        .filter(f"(root = largest OR root < other_root) AND {can_match}")
        .select("node", "other")
    )


def _filter_similar_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep the (``node``, ``other``) pairs whose Jaccard similarity meets the threshold."""
    pairs = checkpoint_and_release(pairs.distinct())
    with_node_sigs = checkpoint_and_release(
        salted_join(pairs, signature_sets, ["node"], ["other"], "inner")
    )
    with_both_sigs = salted_join(
        with_node_sigs,
        signature_sets.toDF("other", "theirs"),
        ["other"],
        ["node"],
        "inner",
    )
    is_similar = jaccard_similarity("signatures", "theirs") >= threshold - _TOLERANCE
    return with_both_sigs.filter(is_similar).select("node", "other")

"""Corpus self-join on the Jaccard similarity of word shingles.

A single pass computes a MinHash sketch of each full text. Duplicates are then collapsed,
``chosen_path`` finds candidate groups from the sketches, and ``exact_links`` compares the texts
within each group. Every link is therefore verified, and only texts with a candidate match are
fetched a second time. Shingles and shingle sets are identified by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, make_valid_utf8

from duebook.functions.sql import aliased_columns
from duebook.llm.arrays import to_binary_array, slice_batches
from duebook.llm.chosen_path import ChosenPath, find_candidate_groups
from duebook.llm.exact_links import ComparisonConfig, count_links
from duebook.llm.frames import (
    TASK_PARTITION_KEY,
    row_key,
    checkpoint_and_release,
    text_or_empty,
    pack_row_struct,
)
from duebook.llm.shingles import compute_minhash_sketches
from duebook.operators.components import connected_components
from duebook.operators.joins import broadcast_or_salted_join, with_group_minimum

# Sized so that a slice's shingles stay in the CPU cache during the MinHash permutations.
_SLICE_BYTES = 256 * 1024


def cluster_similar_documents(
    docs: DataFrame,
    method: ChosenPath = ChosenPath(),
    config: ComparisonConfig = ComparisonConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, cluster (``class_id``) and count of similar rows (``n_links``).

    A cluster is a connected component of the similarity graph, identified by its lowest ``doc_id``.
    Texts are compared in full, ignoring case and whitespace differences. A text shorter than one
    shingle matches only equal texts, and null is treated as an empty string. The threshold is
    inclusive. Repeated rows count as ordinary duplicates. A row with a null ID is clustered but
    cannot supply the cluster ID. Other columns are ignored, and empty input gives empty output.
    """
    assignments = _assign_clusters(docs, method, config)
    return assignments.select("doc_id", "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    method: ChosenPath = ChosenPath(),
    config: ComparisonConfig = ComparisonConfig(),
) -> DataFrame:
    """Keep one lowest-ID row, with all columns, per ``cluster_similar_documents`` cluster."""
    duplicate_flags = (
        _assign_clusters(docs, method, config)
        .filter("n_links > 0")
        .selectExpr("row_key", "root", "doc_id <=> class_id AS leads")
        .distinct()
    )
    keyed_docs = docs.select(pack_row_struct(docs), row_key())
    flagged_docs = broadcast_or_salted_join(
        keyed_docs,
        checkpoint_and_release(duplicate_flags),
        ["row_key"],
        TASK_PARTITION_KEY,
    )
    representatives = flagged_docs.filter("leads").dropDuplicates(["root"])
    return flagged_docs.filter("root IS NULL").union(representatives).select("row.*")


def _assign_clusters(
    docs: DataFrame, method: ChosenPath, config: ComparisonConfig
) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("bigint"),
        row_key(),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    doc_sketches = checkpoint_and_release(_sketch_texts(texts, config.width))
    distinct_sets = checkpoint_and_release(
        doc_sketches.groupBy("node", "sketch").agg(
            *aliased_columns(
                copies="count(*)", first_id="min(doc_id)", row_key="min(row_key)"
            )
        )
    )
    candidates = find_candidate_groups(distinct_sets, method).join(
        distinct_sets.drop("sketch", "first_id"), "node"
    )
    members = broadcast_or_salted_join(
        texts,
        checkpoint_and_release(candidates),
        ["row_key"],
        TASK_PARTITION_KEY,
        "inner",
    )
    members = members.select("node", "group", "copies", "text").distinct()
    links = checkpoint_and_release(count_links(members, method.threshold, config))
    clusters = _build_clusters(distinct_sets, links)
    return broadcast_or_salted_join(
        doc_sketches.drop("sketch"), clusters, ["node"], TASK_PARTITION_KEY
    ).selectExpr(
        "doc_id",
        "row_key",
        "root",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _sketch_texts(texts: DataFrame, width: int) -> DataFrame:
    """Replace each text with its MinHash ``sketch`` and ``node``, a digest shared by duplicates."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            nodes, tokens = compute_minhash_sketches(batch["text"], width)
            packed_sketches = to_binary_array(
                tokens, np.arange(len(tokens) + 1) * tokens[0].nbytes
            )
            keys = batch.drop_columns("text")
            yield keys.append_column("node", pa.array(nodes)).append_column(
                "sketch", packed_sketches
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id bigint, row_key bigint, node bigint, sketch binary"
    )


def _build_clusters(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``root``, ``class_id`` and ``n_links`` for each node with a duplicate or a link."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = (
        distinct_sets.join(link_counts, "node", "left")
        .selectExpr("node", "first_id", "copies - 1 + coalesce(links, 0) AS n_links")
        .filter("n_links > 0")
        .join(connected_components(links.select("node", "other")), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    return checkpoint_and_release(
        with_group_minimum(linked_nodes, "root", "first_id", "class_id").drop(
            "first_id"
        )
    )

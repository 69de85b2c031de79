"""Exact counts of similar texts within candidate groups, without emitting every pair.

A group that fits in one block is compared in a single pass. Larger groups are partitioned into
blocks, and each pair of blocks forms a separate tile, so no comparison involves more than two
blocks. Texts close to a large group's centroid are similar to each other by the triangle
inequality, so comparisons between them are skipped. The cost of a very large group of near
duplicates is therefore linear in its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duebook.functions.sql import aliased_columns
from duebook.llm.arrays import (
    merge_components,
    lengths_to_parent_indices,
    chunk_by_weight,
    concat_ranges,
    find_run_boundaries,
    slice_batches,
)
from duebook.llm.frames import map_groups, checkpoint_and_release
from duebook.llm.shingles import shingle_sets
from duebook.operators.joins import broadcast_or_salted_join

_SLICE_BYTES = 512 * 1024
_MATRIX_CELLS = 4 * 1024 * 1024


@dataclass(frozen=True)
class ComparisonConfig:
    """Text comparison settings: shingle ``width`` in words and approximate block size limits."""

    width: int = 5
    block_texts: int = 512
    block_bytes: int = 2 * 1024 * 1024

    def blocks_for(self, condition: str) -> str:
        """Return a SQL aggregate counting the blocks needed for texts matching ``condition``."""
        block_fraction = (
            f"greatest(octet_length(text) / {self.block_bytes}, 1 / {self.block_texts})"
        )
        return f"CAST(ceil(sum(IF({condition}, least({block_fraction}, 1), 0))) AS INT)"


def count_links(
    members: DataFrame, threshold: float, config: ComparisonConfig
) -> DataFrame:
    """Compare each ``node``'s ``text`` with the other texts in its ``group``.

    Each node represents ``copies`` duplicate documents. A node can have multiple output rows, or
    none if it has no similar nodes. Across those rows, ``links`` sums to the total copies of all
    similar nodes, and the edges to ``other`` transitively connect it to all of them.
    """
    members = _mark_central(checkpoint_and_release(members), threshold, config)
    group_stats = members.groupBy("group").agg(
        *aliased_columns(
            outer_blocks=config.blocks_for("NOT central"),
            central_blocks=config.blocks_for("central"),
            central_copies="sum(copies) FILTER (WHERE central)",
            central_node="min(node) FILTER (WHERE central)",
        )
    )
    split_groups = checkpoint_and_release(
        group_stats.filter("outer_blocks > 1 OR central_blocks > 0")
    )
    members_with_stats = broadcast_or_salted_join(
        members, split_groups, ["group"], ["node"]
    )
    members_with_stats = members_with_stats.fillna(
        {"outer_blocks": 1, "central_blocks": 0}
    )

    block_expr = "IF(central, outer_blocks + pmod(node, central_blocks), pmod(node, outer_blocks))"
    partner_blocks_expr = (
        "sequence(0, outer_blocks + IF(central, 0, central_blocks) - 1)"
    )
    tiles = (
        members_with_stats.filter("outer_blocks > 0")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partner_blocks_expr}) AS partner"
        )
        .selectExpr(
            "group",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block",
            "node",
            "copies",
            "text",
        )
    )
    compare = partial(_compare_tiles, threshold=threshold, width=config.width)
    schema = "node bigint, other bigint, links bigint"
    central_links = members_with_stats.filter("central").selectExpr(
        "node", "central_node AS other", "central_copies - copies AS links"
    )
    return map_groups(tiles, ["group", "low", "high"], compare, schema).union(
        central_links
    )


def _mark_central(
    members: DataFrame, threshold: float, config: ComparisonConfig
) -> DataFrame:
    """Flag texts within half the maximum Jaccard distance of a large group's centroid as ``central``.

    Any set is a valid centroid. This uses the shingles shared by most texts in the first block.
    """
    width = config.width
    block_counts = members.groupBy("group").agg(
        *aliased_columns(blocks=config.blocks_for("true"))
    )
    large_groups = checkpoint_and_release(block_counts.filter("blocks > 1"))
    if large_groups.isEmpty():
        return members.withColumn("central", lit(False))

    def compute_centroids(table: pa.Table) -> Iterator[pa.RecordBatch]:
        groups = table["group"].to_numpy()
        for start, end in pairwise(find_run_boundaries(groups)):
            sets = shingle_sets(table["text"][start:end], width)
            shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
            centroid = shingles[2 * doc_freqs > len(sets)]
            yield pa.record_batch(
                {"group": groups[[start]], "centre": [centroid.tobytes()]}
            )

    def add_central_flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            centroids = (
                np.frombuffer(raw or b"", np.uint64)
                for raw in batch["centre"].to_pylist()
            )
            similarity = np.array(
                [*map(_jaccard, shingle_sets(batch["text"], width), centroids)]
            )
            is_central = pa.array(similarity > (1 + threshold) / 2)
            yield batch.drop_columns("centre").append_column("central", is_central)

    members_with_counts = broadcast_or_salted_join(
        members, large_groups, ["group"], ["node"]
    )
    first_block = members_with_counts.filter("pmod(node, blocks) = 0").select(
        "group", "text"
    )
    centroids = map_groups(
        first_block, ["group"], compute_centroids, "group bigint, centre binary"
    )
    large_group_members = members_with_counts.filter("blocks IS NOT NULL").select(
        "group", "node", "copies", "text"
    )
    flagged_members = broadcast_or_salted_join(
        large_group_members, checkpoint_and_release(centroids), ["group"], ["node"]
    ).mapInArrow(
        add_central_flag,
        "group bigint, node bigint, copies bigint, text string, central boolean",
    )
    small_group_members = (
        members_with_counts.filter("blocks IS NULL")
        .drop("blocks")
        .withColumn("central", lit(False))
    )
    return small_group_members.unionByName(checkpoint_and_release(flagged_members))


def _jaccard(one: np.ndarray, other: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(one, other, assume_unique=True))
    return intersection_size / (len(one) + len(other) - intersection_size)


def _compare_tiles(
    table: pa.Table, threshold: float, width: int
) -> Iterator[pa.RecordBatch]:
    group, low, high, block, nodes, copies = (
        table[name].to_numpy()
        for name in ("group", "low", "high", "block", "node", "copies")
    )
    bounds = find_run_boundaries(group, low, high)
    tile_bytes = np.add.reduceat(
        pc.binary_length(table["text"]).to_numpy(), bounds[:-1]
    )
    root_nodes = nodes.copy()
    link_counts = np.zeros_like(copies)
    for start_tile, end_tile in chunk_by_weight(tile_bytes, _SLICE_BYTES):
        offset = bounds[start_tile]
        sets = shingle_sets(table["text"][offset : bounds[end_tile]], width)
        for start, end in pairwise(bounds[start_tile : end_tile + 1]):
            is_similar = (
                _jaccard_matrix(sets[start - offset : end - offset]) >= threshold
            )
            exclusion_keys = (
                nodes[start:end] if low[start] == high[start] else block[start:end]
            )
            is_similar &= exclusion_keys[:, None] != exclusion_keys
            link_counts[start:end] = is_similar @ copies[start:end]
            roots = merge_components(np.arange(end - start), *is_similar.nonzero())
            root_nodes[start:end] = nodes[start + roots]
    yield pa.record_batch(
        {"node": nodes, "other": root_nodes, "links": link_counts}
    ).filter(link_counts > 0)


def _jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise Jaccard similarity from the incidence matrix of shingles in multiple sets."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    bounds = find_run_boundaries(shingles[order])
    doc_freqs = np.diff(bounds)
    starts = bounds[:-1][doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    set_indices = lengths_to_parent_indices(sizes)[order]

    intersection_sizes = np.zeros((len(sets), len(sets)))
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for offset in range(0, len(starts), chunk_size):
        chunk = slice(offset, offset + chunk_size)
        incidence = np.zeros((len(sets), len(starts[chunk])), np.float32)
        incidence[
            set_indices[concat_ranges(starts[chunk], doc_freqs[chunk])],
            lengths_to_parent_indices(doc_freqs[chunk]),
        ] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)

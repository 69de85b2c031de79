"""Approximate maximum inner product search (MIPS) using a permutation index.

Implements Amato, Gennaro and Savino, "MI-File: Using Inverted Files for Scalable Approximate
Similarity Search" (2014). Each vector is represented by a ranked list of its nearest pivots and is
added to each one's posting list with that pivot's rank. A query reads the posting lists of its own
nearest pivots, ranks vectors by Spearman's footrule distance, and reranks the top candidates by
exact inner product.

Each shard has its own inverted index, so posting lists do not grow with corpus size or with the
number of identical vectors. A pivot ranking captures direction but not magnitude, so each shard
holds vectors of similar norm. Queries are run against the shards in blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    create_map,
    desc,
    expr,
    lit,
    log,
    pmod,
    row_number,
    size,
    xxhash64,
)

from duebook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from duebook.llm.frames import checkpoint_and_release

_SHARD_SCHEMA = (
    "shard int, ids array<bigint>, vectors array<double>,"
    " members array<array<int>>, positions array<array<smallint>>"
)

# Maximum ratio between the norms of any two vectors in a shard.
_BAND_RATIO = 1.1

_QUERIES_PER_BLOCK = 2048
_VECTOR_BATCH_SIZE = 512


@dataclass(frozen=True)
class PermutationIndexConfig:
    """Settings for building and searching a permutation index.

    ``pivots`` is the number of vectors sampled by hash as pivots; there is no other training step.
    Each vector is indexed under its ``prefix`` nearest pivots. A shard holds about
    ``shard_values`` numeric values. A query reranks a ``rerank_share`` fraction of each shard's
    vectors, and at least ``rerank_factor`` times the number of results requested.
    """

    pivots: int = 2048
    prefix: int = 128
    shard_values: int = 512 * 1024
    rerank_share: float = 0.15
    rerank_factor: int = 8


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index. Each ``shards`` row holds a shard's vectors and per-pivot posting lists."""

    shape: PermutationIndexConfig
    pivots: Broadcast
    shards: DataFrame
    shard_count: int


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``norm`` for rows with a finite, nonzero ``embedding``.

    Drops null IDs, null, empty or zero vectors, and vectors with a null or non-finite component.
    """
    return (
        df.selectExpr(
            "CAST(vec_id AS BIGINT)", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
        )
        .withColumn(
            "norm", expr("aggregate(vector, 0D, (norm, part) -> hypot(norm, part))")
        )
        .filter("vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')")
    )


def build_index(
    df: DataFrame, config: PermutationIndexConfig = PermutationIndexConfig()
) -> PermutationIndex:
    """Index the vectors that pass ``filter_valid_vectors``, zero-padding shorter ones."""
    vectors = checkpoint_and_release(filter_valid_vectors(df))
    norm_band = F.round(log("norm") / math.log(_BAND_RATIO)).cast("int")
    band_stats = sorted(
        vectors.groupBy(norm_band).agg(count("*"), F.max(size("vector"))).collect()
    )
    width = max((max_dim for _, _, max_dim in band_stats), default=1)
    sample = (
        vectors.orderBy(xxhash64("vec_id", "vector")).limit(config.pivots).toArrow()
    )
    unit_vectors = (
        _to_matrix(sample["vector"], width) / sample["norm"].to_numpy()[:, None]
    )
    pivots = df.sparkSession.sparkContext.broadcast(unit_vectors)

    band_map_entries, shard_count = [], 0
    for band_id, vector_count, _ in band_stats:
        band_shard_count = math.ceil(
            vector_count * max(width, config.prefix // 2) / config.shard_values
        )
        band_map_entries += [lit(band_id), lit([shard_count, band_shard_count])]
        shard_count += band_shard_count
    shard_range = create_map(*band_map_entries).cast("map<int, array<int>>")[norm_band]
    shard_id = (shard_range[0] + pmod(xxhash64("vec_id"), shard_range[1])).cast("int")

    def index_shard(table: pa.Table) -> pa.Table:
        return _build_inverted_index(
            table.sort_by("vec_id"), pivots.value, config.prefix
        )

    sharded_vectors = vectors.select(
        shard_id.alias("shard"), "vec_id", "vector"
    ).distinct()
    shards = sharded_vectors.groupBy("shard").applyInArrow(index_shard, _SHARD_SCHEMA)
    return PermutationIndex(config, pivots, checkpoint_and_release(shards), shard_count)


def search(index: PermutationIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the approximate ``k`` nearest neighbors of each valid vector in ``queries``.

    Queries are filtered with ``filter_valid_vectors``. The output columns are ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, the exact double-precision inner product. A query
    never matches its own ID, and matches all other vectors if there are at most ``k``. Ties are
    broken by ascending ID. Duplicate rows count once and other columns are ignored. The result is
    empty if there are no queries or the index is empty.
    """
    config, pivots = index.shape, index.pivots

    @arrow_udf("array<int>")
    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        pivot_ids = _rank_nearest_pivots(
            _to_matrix(vectors, pivots.value.shape[1]), pivots.value, config.prefix
        )
        return to_list_array(
            pivot_ids.ravel(), np.full(len(pivot_ids), pivot_ids.shape[1])
        )

    def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        empty = {
            "query_id": np.int64([]),
            "vec_id": np.int64([]),
            "score": np.float64([]),
        }
        results = [
            empty,
            *(_search_shard(shard, query_block, k, config) if len(shard) else []),
        ]
        return pa.table(
            {
                name: np.concatenate([result[name] for result in results])
                for name in empty
            }
        )

    valid_queries = filter_valid_vectors(queries).select("vec_id", "vector").distinct()
    valid_queries = checkpoint_and_release(
        valid_queries.withColumn("pivots", find_nearest_pivots("vector"))
    )
    block_count = max(math.ceil(valid_queries.count() / _QUERIES_PER_BLOCK), 1)
    replicated_queries = valid_queries.selectExpr(
        "*",
        f"CAST(pmod(xxhash64(vec_id), {block_count}) AS INT) AS block",
        f"explode(sequence(0, {max(index.shard_count - 1, 0)})) AS shard",
    )
    replicated_shards = index.shards.selectExpr(
        "*", f"explode(sequence(0, {block_count - 1})) AS block"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        replicated_shards.groupBy("shard", "block")
        .cogroup(replicated_queries.groupBy("shard", "block"))
        .applyInArrow(search_block, "query_id bigint, vec_id bigint, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def measure_recall(index: PermutationIndex, queries: DataFrame, k: int) -> float:
    """Return the recall@k of ``search``, or 1 if there are no true neighbors.

    Ground truth requires scoring every vector, so use a sample of a few thousand queries when
    tuning ``rerank_share`` for a large index.
    """
    exhaustive_index = replace(index, shape=replace(index.shape, rerank_share=1.0))
    retrieved, ground_truth = (
        search(search_index, queries, k).select("query_id", "vec_id").distinct()
        for search_index in (index, exhaustive_index)
    )
    joined = ground_truth.join(
        retrieved.withColumn("hit", lit(1)), ground_truth.columns, "left"
    )
    return joined.selectExpr("coalesce(try_divide(count(hit), count(*)), 1D)").first()[
        0
    ]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix with ``width`` columns, truncating or zero-padding each row."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _rank_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the indices of each vector's nearest pivots, nearest first."""
    prefix_length = min(prefix_length, len(pivots))
    pivot_ids = np.empty((len(vectors), prefix_length), np.int32)
    for start in range(0, len(vectors) if prefix_length else 0, _VECTOR_BATCH_SIZE):
        batch_slice = slice(start, start + _VECTOR_BATCH_SIZE)
        distances = -vectors[batch_slice] @ pivots.T
        nearest = np.argpartition(distances, prefix_length - 1)[:, :prefix_length]
        sort_order = np.argsort(np.take_along_axis(distances, nearest, 1))
        pivot_ids[batch_slice] = np.take_along_axis(nearest, sort_order, 1)
    return pivot_ids


def _build_inverted_index(
    shard: pa.Table, pivots: np.ndarray, prefix_length: int
) -> pa.Table:
    vectors = _to_matrix(shard["vector"], pivots.shape[1])
    pivot_ids = _rank_nearest_pivots(vectors, pivots, prefix_length)
    members, positions = np.divmod(
        np.argsort(pivot_ids.ravel(), kind="stable"), pivot_ids.shape[1]
    )
    lengths = np.bincount(pivot_ids.ravel(), minlength=len(pivots))
    arrays = {
        "ids": shard["vec_id"].to_numpy(),
        "vectors": vectors.ravel(),
        "members": to_list_array(members.astype(np.int32), lengths),
        "positions": to_list_array(positions.astype(np.int16), lengths),
    }
    shard_row = {
        name: to_list_array(values, [len(values)]) for name, values in arrays.items()
    }
    return pa.table({"shard": shard["shard"][:1], **shard_row})


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, config: PermutationIndexConfig
) -> Iterator[dict[str, np.ndarray]]:
    ids = shard["ids"][0].values.to_numpy()
    vectors = shard["vectors"][0].values.to_numpy().reshape(len(ids), -1)
    posting_lists = shard["members"][0].values
    members = posting_lists.flatten().to_numpy()
    lengths = pc.list_value_length(posting_lists).to_numpy()
    positions = shard["positions"][0].values.flatten().to_numpy()
    offsets = lengths_to_offsets(lengths)
    rerank_count = max(
        config.rerank_factor * k + 1, int(config.rerank_share * len(ids))
    )

    query_ids = query_block["vec_id"].to_numpy()
    queries = _to_matrix(query_block["vector"], vectors.shape[1])
    for query_id, query, pivot_ids in zip(
        query_ids, queries, query_block["pivots"].to_numpy()
    ):
        # A pivot missing from a prefix is ranked just past its end. Each pivot present in both
        # prefixes therefore reduces the distance by 2 * (prefix length - its larger position).
        posting_indices = concat_ranges(offsets[pivot_ids], lengths[pivot_ids])
        weights = len(pivot_ids) - np.maximum(
            positions[posting_indices], lengths_to_parent_indices(lengths[pivot_ids])
        )
        footrule = len(pivot_ids) * (len(pivot_ids) + 1) - 2 * np.bincount(
            members[posting_indices], weights, len(ids)
        )

        sort_keys = footrule * len(ids) + np.arange(len(ids))
        candidates = np.argpartition(sort_keys, min(rerank_count, len(ids)) - 1)[
            :rerank_count
        ]
        candidates = candidates[ids[candidates] != query_id]
        scores = (vectors[candidates] * query).sum(axis=1)
        top_k = np.lexsort((candidates, -scores))[:k]
        query_id_column = np.full(len(top_k), query_id)
        yield {
            "query_id": query_id_column,
            "vec_id": ids[candidates[top_k]],
            "score": scores[top_k],
        }

"""Candidate generation for set similarity joins using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018). Each
set is represented by the tokens of its MinHash sketch. A run starts with all sets in one bucket and
splits each bucket on an average of 1 / threshold sampled sketch positions: sets with the same token
at a position go to the same child bucket. Small buckets are compared by brute force. Runs are
repeated until a pair exactly at the threshold is found with the target probability, even if it
falls in the deepest bucket of every run.

Spark performs the first split and keeps splitting buckets that are too large for a task. The rest
of the recursion happens inside tasks. Splitting does not separate near duplicates, so a dense
bucket, where most sets are similar to one pivot, is resolved immediately: those sets are linked to
the pivot and removed. Any set close enough to the pivot to be similar to one of them is also linked.

Only enough links to connect the candidates are emitted, rather than every candidate pair.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from statistics import median_high

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    lit,
    min_by,
    struct,
    xxhash64,
)

from duebook.llm.arrays import (
    flatten_bytes,
    merge_components,
    lengths_to_parent_indices,
    chunk_by_weight,
    concat_ranges,
    find_run_boundaries,
    mix64,
)
from duebook.llm.frames import map_groups, checkpoint_and_release
from duebook.llm.shingles import SKETCH_TOKENS
from duebook.operators.components import connected_components
from duebook.operators.joins import hot_among, salted_join, broadcast_or_salted_join

# Tree depth assumed when planning the initial runs. More runs are added if the trees are deeper.
_EXPECTED_DEPTH = 8

# Fraction of the false negative budget allocated to comparing sketches instead of full sets.
_SKETCH_FALSE_NEGATIVE_SHARE = 0.1

_PAIR_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class ChosenPath:
    """Parameters for finding pairs with similarity >= ``threshold`` with probability ``recall``.

    Buckets of at most ``small_bucket`` sets are compared by brute force, and those of at most
    ``task_bucket`` are processed within a task. Larger buckets are split, never truncated.
    """

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 128
    task_bucket: int = 20_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be in (0, 1], and the recall in (0, 1)"
            )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching tokens for two sketches to form a candidate pair."""
        false_negative_budget = (1 - self.recall) * _SKETCH_FALSE_NEGATIVE_SHARE
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), false_negative_budget)
        )

    @property
    def reach(self) -> int:
        """The minimum number of tokens a pivot shares with a candidate two hops away."""
        return 2 * self.least_agreement - SKETCH_TOKENS

    def recall_after(self, depths: Sequence[int]) -> float:
        """Return a lower bound on recall after runs of the given depths."""
        similarity = np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        extra_branch_prob, branches = math.modf(1 / self.threshold)
        collision_probs = [np.ones_like(similarity)]
        while len(collision_probs) <= max(depths, default=0):
            miss_prob = 1 - similarity * collision_probs[-1]
            collision_probs.append(
                1
                - miss_prob**branches
                * (1 - extra_branch_prob + extra_branch_prob * miss_prob)
            )
        detection_prob = 1 - np.prod(
            [1 - collision_probs[depth] for depth in depths], axis=0
        )
        return float(
            (self._agreement_odds() * detection_prob)[self.least_agreement :].sum()
        )

    def runs_to_add(self, depths: Sequence[int]) -> int:
        """Return how many more runs at the median depth so far would reach the target recall."""
        depth = median_high(depths or [_EXPECTED_DEPTH])
        return next(
            n
            for n in count()
            if self.recall_after([*depths, *[depth] * n]) >= self.recall
        )

    def _agreement_odds(self) -> np.ndarray:
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def find_candidate_groups(sketches: DataFrame, method: ChosenPath) -> DataFrame:
    """Return the ``group`` of each ``node`` whose ``sketch`` has at least one candidate match."""
    depths, link_dfs = [], []
    while additional_runs := method.runs_to_add(depths):
        runs = range(len(depths), len(depths) + additional_runs)
        run_results = _run_chosen_path(sketches.select("node", "sketch"), runs, method)
        max_depths = dict(run_results.groupBy("run").agg(F.max("depth")).collect())
        depths += [max_depths.get(run, 1) for run in runs]
        link_dfs.append(run_results.select("node", "other"))
    edges = reduce(DataFrame.union, link_dfs)
    return add_root_self_links(connected_components(edges)).withColumnRenamed(
        "root", "group"
    )


def add_root_self_links(components: DataFrame) -> DataFrame:
    """Add a (``node``, ``root``) row that maps each component root to itself."""
    return components.union(components.selectExpr("root AS node", "root").distinct())


def _run_chosen_path(sketches: DataFrame, runs: range, method: ChosenPath) -> DataFrame:
    """Return links from ``node`` to ``other``, along with the ``depth`` each ``run`` reached."""
    members = sketches.selectExpr(
        "*", f"explode(sequence({runs[0]}, {runs[-1]})) AS run"
    )
    members = members.withColumn("path", xxhash64(lit(method.seed), "run"))
    result_dfs = []
    for depth in count(1):
        bucketed = _split_bucket_rows(members, method)
        bucket_sizes = checkpoint_and_release(
            bucketed.groupBy("path").count().filter("count > 1")
        )
        hot_keys = hot_among(bucket_sizes, ["path"], "count")
        # Most sets are in singleton buckets, so drop those before joining the sketches.
        collisions = salted_join(
            bucketed, bucket_sizes, ["path"], ["node"], "inner", hot_keys
        ).join(sketches, "node")
        task_buckets = collisions.filter(col("count") <= method.task_bucket).drop(
            "count"
        )
        recurse = partial(_recurse_buckets, method=method, depth=depth)
        schema = "node bigint, other bigint, run int, depth int"
        result_dfs.append(
            checkpoint_and_release(map_groups(task_buckets, ["path"], recurse, schema))
        )
        if bucket_sizes.filter(col("count") > method.task_bucket).isEmpty():
            return reduce(DataFrame.union, result_dfs)
        pivot_results = _compare_to_pivot(
            collisions.filter(col("count") > method.task_bucket), method
        )
        result_dfs.append(
            pivot_results.selectExpr(
                "node", "IF(linked, pivot, NULL)", "run", f"{depth + 1}"
            )
        )
        members = pivot_results.filter("NOT leaves")


def _split_bucket_rows(members: DataFrame, method: ChosenPath) -> DataFrame:
    """Assign each bucket member one child ``path`` per sketch position sampled for its bucket."""
    branch_count_expr = f"CAST({1 / method.threshold}D + pmod(xxhash64(path), {2**32}) / {2**32} AS INT)"
    position_expr = f"CAST(pmod(xxhash64(path, branch), {SKETCH_TOKENS}) AS INT)"
    return members.selectExpr(
        "*", f"explode(sequence(1, {branch_count_expr})) AS branch"
    ).selectExpr(
        "run",
        "node",
        f"xxhash64(path, branch, substring(sketch, 4 * {position_expr} + 1, 4)) AS path",
    )


def _compare_to_pivot(members: DataFrame, method: ChosenPath) -> DataFrame:
    """Flag oversized buckets' members to link to a ``pivot`` (``linked``) or prune (``leaves``)."""

    @arrow_udf("int")
    def count_matches(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            _count_matching_tokens(_truncate_tokens(left), _truncate_tokens(right)),
            pa.int32(),
        )

    members = checkpoint_and_release(members)
    pivot = struct(col("node").alias("pivot"), col("sketch").alias("pivot_sketch"))
    pivots = members.groupBy("path").agg(
        min_by(pivot, xxhash64("path", "node")).alias("drawn")
    )
    scored = checkpoint_and_release(
        broadcast_or_salted_join(
            members,
            checkpoint_and_release(pivots.select("path", "drawn.*")),
            ["path"],
            ["node"],
        )
        .withColumn("agreement", count_matches("sketch", "pivot_sketch"))
        .drop("pivot_sketch")
    )
    is_candidate = col("agreement") >= method.least_agreement
    density = scored.groupBy("path").agg(
        (2 * count_if(is_candidate) >= F.count("*")).alias("dense")
    )
    return broadcast_or_salted_join(
        scored, checkpoint_and_release(density), ["path"], ["node"]
    ).withColumns(
        {
            "linked": col("dense") & (col("agreement") >= method.reach),
            "leaves": col("dense") & is_candidate,
        }
    )


def _recurse_buckets(
    buckets: pa.Table, method: ChosenPath, depth: int
) -> Iterator[pa.RecordBatch]:
    """Run the remaining recursion breadth-first over a table of complete buckets."""
    nodes, first_indices, members = np.unique(
        buckets["node"], return_index=True, return_inverse=True
    )
    tokens = _truncate_tokens(buckets["sketch"])[first_indices]
    paths = buckets["path"].to_numpy().view(np.uint64)
    runs = buckets["run"].to_numpy()
    roots, max_depths = np.arange(len(nodes)), {}
    while len(members):
        max_depths |= dict.fromkeys(np.unique(runs).tolist(), depth)
        order = np.lexsort((mix64(paths ^ nodes[members].view(np.uint64)), paths))
        members = members[order]
        paths = paths[order]
        runs = runs[order]
        roots, needs_split = _link_within_buckets(
            tokens, members, find_run_boundaries(paths), roots, method
        )
        parents, paths = _split_buckets(
            tokens, members[needs_split], paths[needs_split], method
        )
        members = members[needs_split][parents]
        runs = runs[needs_split][parents]
        depth = depth + 1

    is_linked = roots != np.arange(len(nodes))
    links = pa.table({"node": nodes[is_linked], "other": nodes[roots[is_linked]]})
    depths = pa.table(
        {
            "run": np.int32(list(max_depths)),
            "depth": np.int32(list(max_depths.values())),
        }
    )
    yield from pa.concat_tables([links, depths], promote_options="default").to_batches()


def _link_within_buckets(
    tokens: np.ndarray,
    members: np.ndarray,
    bounds: np.ndarray,
    roots: np.ndarray,
    method: ChosenPath,
) -> tuple[np.ndarray, np.ndarray]:
    """Link candidates in small or dense buckets. Return new roots and a mask of rows to split."""
    bucket_sizes = np.diff(bounds)
    min_matches = method.least_agreement
    bucket_indices = lengths_to_parent_indices(bucket_sizes)
    row_indices = np.arange(len(members))
    is_large = (bucket_sizes > method.small_bucket)[bucket_indices]

    pair_counts = np.where(is_large, 0, bounds[1:][bucket_indices] - row_indices - 1)
    for start, end in chunk_by_weight(pair_counts, _PAIR_BATCH_SIZE):
        left = members[start:end].repeat(pair_counts[start:end])
        right = members[
            concat_ranges(row_indices[start:end] + 1, pair_counts[start:end])
        ]
        disconnected = roots[left] != roots[right]
        left = left[disconnected]
        right = right[disconnected]
        is_candidate = (
            _count_matching_tokens(tokens[left], tokens[right]) >= min_matches
        )
        roots = merge_components(roots, left[is_candidate], right[is_candidate])

    pivots = members[bounds[:-1]][bucket_indices]
    match_counts = _count_matching_tokens(tokens[members], tokens[pivots])
    is_dense = (
        is_large
        & (
            2 * np.bincount(bucket_indices, match_counts >= min_matches) >= bucket_sizes
        )[bucket_indices]
    )
    is_linked = is_dense & (match_counts >= method.reach)
    roots = merge_components(roots, members[is_linked], pivots[is_linked])
    return roots, is_large & ~(is_dense & (match_counts >= min_matches))


def _split_buckets(
    tokens: np.ndarray, members: np.ndarray, paths: np.ndarray, method: ChosenPath
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent row index and child path for each member and sampled sketch position."""
    branch_counts = (1 / method.threshold + mix64(paths) / 2.0**64).astype(np.int64)
    parents = lengths_to_parent_indices(branch_counts)
    branch_hashes = mix64(
        paths[parents]
        + concat_ranges(np.ones_like(branch_counts), branch_counts).astype(np.uint64)
    )
    return parents, mix64(
        branch_hashes + tokens[members[parents], branch_hashes % SKETCH_TOKENS]
    )


def _truncate_tokens(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the low byte of each token. Truncation can add false matches but never loses any."""
    return flatten_bytes(sketches)[0][::4].reshape(-1, SKETCH_TOKENS)


def _count_matching_tokens(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right).view(np.uint8).sum(axis=1, dtype=np.uint8).astype(np.int32)

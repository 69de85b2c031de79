"""Tests for assigning contiguous, byte-balanced shards independently of input partitioning."""

import zlib
from collections import Counter
from itertools import accumulate

import pytest
from duebook.llm.sharding import assign_shards
from tests.llm.corpus import documents
from tests.support.rows import collect_dicts


def reference_shard_assignments(sizes, num_shards):
    """Yield each row's shard and position within it, using a single cumulative sum of ``sizes``."""
    boundaries = [sum(sizes) * shard // num_shards for shard in range(1, num_shards)]
    row_counts = Counter()
    for offset, size in zip(accumulate(sizes, initial=0), sizes):
        shard = sum(boundary <= offset + size // 2 for boundary in boundaries)
        yield shard, row_counts[shard]
        row_counts[shard] += 1


def test_empty_input_returns_no_shards(spark):
    assert collect_dicts(assign_shards(documents(spark, []), 8)) == []

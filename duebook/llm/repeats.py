"""Exact substring deduplication: remove long repeated byte strings using sharded suffix arrays.

A suffix array over the whole corpus is too large for one task, and per-partition arrays would miss
duplicates across partitions. Text is therefore partitioned by content (see ``anchors``), so that
identical substrings end up in the same shard wherever they occur:

1. Skip segments whose anchor is unique in the corpus, since they cannot contain a repeat. Only the
   remaining segments' bytes are shuffled.
2. Deduplicate identical segments and keep a count, so a shard processes only one copy of each.
3. Build each shard's suffix array by induced sorting, and find repeats from the longest common
   prefixes (LCP) of adjacent suffixes.
4. Join the repeats back to their documents and merge them into spans.

If an anchor's distinct segments exceed the shard size, they are exploded into individual windows
and matched by hash instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    expr,
    length,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from duebook.functions.sql import aliased_columns
from duebook.llm.anchors import SEGMENTS_TYPE, extract_segments
from duebook.llm.arrays import (
    flatten_bytes,
    chunk_by_weight,
    concat_ranges,
    find_run_boundaries,
    slice_batches,
    find_true_runs,
)
from duebook.llm.frames import (
    TASK_PARTITION_KEY,
    map_groups,
    row_key,
    checkpoint_and_release,
    text_or_empty,
    pack_row_struct,
)
from duebook.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from duebook.operators.joins import hot_among, salted_join, broadcast_or_salted_join

_SPANS_TYPE = "array<struct<start: int, end: int>>"

# Composite key of a distinct segment: its anchor and content hash.
_CONTENT_KEY = ["anchor", "digest"]

# Sized so that the hashes of one slice fit in a core's CPU cache.
_SLICE_BYTES = 64 * 1024

# Delimits the segments in a shard. This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding ``width``-byte repeats, with about ``shard_bytes`` of text per shard."""

    width: int = 200
    shard_bytes: int = 1024 * 1024

    def __post_init__(self) -> None:
        if self.width < 1 or self.shard_bytes < 1:
            raise ValueError("the width and the size of a shard must be positive")


def annotate_repeats(
    docs: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    whole_characters: bool = False,
) -> DataFrame:
    """Add ``spans``, the repeated byte ranges of each ``text``, and ``kept``, the remaining bytes.

    A UTF-8 byte is removed if it is part of a ``search.width``-byte substring that also occurs
    elsewhere in the input, in the same text or another. Overlapping matches count, and the first
    occurrence is removed too. Spans are maximal, sorted and end-exclusive. With
    ``whole_characters``, partial characters left at span boundaries are also dropped.

    Null or empty text has no spans and no remaining bytes. Very long text is searched in full.
    Duplicate rows count as repeats of each other; ``doc_id`` may be null or non-unique. All rows
    and columns are preserved, except that existing ``spans`` and ``kept`` columns are replaced.
    Empty input produces empty output.
    """

    @arrow_udf("binary")
    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        has_spans = pc.greater(pc.list_value_length(spans), 0)
        pairs = zip(
            texts.filter(has_spans).to_pylist(), spans.filter(has_spans).to_pylist()
        )
        cleaned_texts = [
            _remove_spans(text, text_spans, whole_characters)
            for text, text_spans in pairs
        ]
        return pc.replace_with_mask(
            texts, has_spans, pa.array(cleaned_texts, texts.type)
        )

    text_bytes = text_or_empty().cast("binary").alias("data")
    spans = _find_repeated_spans(docs.select(row_key(), text_bytes), search)
    keyed_docs = docs.select(pack_row_struct(docs, ["spans", "kept"]), row_key())
    return (
        broadcast_or_salted_join(keyed_docs, spans, ["row_key"], TASK_PARTITION_KEY)
        .selectExpr(
            "row.*", f"coalesce(spans, CAST(array() AS {_SPANS_TYPE})) AS spans"
        )
        .withColumn("kept", strip_spans.asNondeterministic()(text_bytes, "spans"))
    )


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans found by ``annotate_repeats`` from each text, keeping it valid UTF-8.

    Documents left with only whitespace are dropped. Documents without repeats are unchanged.
    """
    annotated_docs = annotate_repeats(
        docs.select(pack_row_struct(docs), "doc_id", "text"),
        search,
        whole_characters=True,
    )
    is_unchanged = size("spans") == 0
    cleaned_text = col("kept").cast("string")
    text = when(is_unchanged, col("text")).otherwise(cleaned_text)
    retained_docs = annotated_docs.filter(is_unchanged | cleaned_text.rlike(r"\S"))
    return retained_docs.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_repeated_spans(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the repeated ``spans`` per ``row_key``, omitting keys with no repeats."""
    segments = checkpoint_and_release(_find_candidate_segments(texts, search.width))
    distinct_segments = checkpoint_and_release(
        segments.groupBy(*_CONTENT_KEY, "data").agg(F.count("*").alias("copies"))
    )
    segment_spans = checkpoint_and_release(
        _search_segments(distinct_segments, search)
        .groupBy(*_CONTENT_KEY)
        .agg(collect_list(struct("start", "end")).alias("spans"))
        .transform(_merge_spans)
    )
    occurrences = segments.select("row_key", *_CONTENT_KEY, col("start").alias("shift"))
    hot_keys = hot_among(distinct_segments, _CONTENT_KEY, "copies")
    return checkpoint_and_release(
        salted_join(
            occurrences,
            segment_spans,
            _CONTENT_KEY,
            TASK_PARTITION_KEY,
            "inner",
            hot_keys,
        )
        .selectExpr("row_key", "shift", "inline(spans)")
        .groupBy("row_key")
        .agg(
            *aliased_columns(
                spans="collect_set(struct(shift + start AS start, shift + end AS end))"
            )
        )
        .transform(_merge_spans)
    )


def _merge_spans(rows: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ``spans``. None are nested, so ends sort like starts."""
    start_spans_sql = (
        "filter(spans, (span, i) -> i = 0 OR span.start > spans[i - 1].end)"
    )
    end_spans_sql = "filter(spans, (span, i) -> i = size(spans) - 1 OR span.end < spans[i + 1].start)"
    merged_sql = f"zip_with({start_spans_sql}, {end_spans_sql}, (a, b) -> struct(a.start AS start, b.end AS end))"
    return rows.withColumn("spans", sort_array("spans")).withColumn(
        "spans", expr(merged_sql)
    )


def _find_candidate_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return the location and ``data`` of each segment whose anchor occurs more than once."""

    def locate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = slice_batches([batch], "data", _SLICE_BYTES)
            segments = pa.concat_arrays(
                [extract_segments(chunk["data"], width) for chunk in chunks]
            )
            yield pa.record_batch({"row_key": batch["row_key"], "segments": segments})

    def extract_segment_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data", 16 * _SLICE_BYTES):
            doc_bytes, row_indices = batch["data"].to_pylist(), pc.list_parent_indices(
                batch["segments"]
            )
            anchors, starts, window_counts = batch["segments"].flatten().flatten()
            locations = zip(
                *(
                    column.to_numpy().tolist()
                    for column in (row_indices, starts, window_counts)
                )
            )
            data = [
                doc_bytes[row_index][start : start + count + width - 1]
                for row_index, start, count in locations
            ]
            columns = [
                batch["row_key"].take(row_indices),
                anchors,
                starts,
                pa.array(data),
            ]
            yield pa.record_batch(columns, ["row_key", "anchor", "start", "data"])

    doc_segments = checkpoint_and_release(
        texts.mapInArrow(locate_segments, f"row_key bigint, segments {SEGMENTS_TYPE}")
    )
    segments = doc_segments.selectExpr("row_key", "inline(segments)")
    repeated_anchors = checkpoint_and_release(
        segments.groupBy("anchor").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    hot_keys = hot_among(repeated_anchors, ["anchor"], "uses")
    candidates = checkpoint_and_release(
        salted_join(
            segments.drop("uses"),
            repeated_anchors.drop("uses"),
            ["anchor"],
            TASK_PARTITION_KEY,
            "inner",
            hot_keys,
        )
        .groupBy("row_key")
        .agg(collect_set(struct("anchor", "start", "windows")).alias("segments"))
    )
    return (
        texts.join(candidates.hint("merge"), "row_key")
        .mapInArrow(
            extract_segment_bytes,
            "row_key bigint, anchor bigint, start int, data binary",
        )
        .withColumn("digest", xxhash64("data"))
    )


def _search_segments(segments: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the ``start`` and ``end`` offsets of repeated spans within deduplicated segments."""
    anchor_sizes = segments.groupBy("anchor").agg(F.sum(length("data")).alias("load"))
    oversized_anchors = checkpoint_and_release(
        anchor_sizes.filter(col("load") > search.shard_bytes)
    )
    search_by_anchor = partial(
        map_groups,
        keys=["anchor"],
        work=partial(_search_shards, search=search),
        schema="anchor bigint, digest bigint, start int, end int",
    )
    if oversized_anchors.isEmpty():
        return search_by_anchor(segments)
    flagged_segments = broadcast_or_salted_join(
        segments, oversized_anchors, ["anchor"], ["digest"]
    )
    window_matches = _match_windows(
        flagged_segments.filter("load IS NOT NULL"), search.width
    )
    return search_by_anchor(
        flagged_segments.filter("load IS NULL").drop("load")
    ).unionByName(window_matches)


def _match_windows(segments: DataFrame, width: int) -> DataFrame:
    windows = segments.selectExpr(
        "*", f"explode(sequence(0, length(data) - {width})) AS start"
    ).selectExpr(
        *_CONTENT_KEY,
        "copies",
        "start",
        f"xxhash64(substring(data, start + 1, {width})) AS window",
    )
    keys = ["window", "anchor"]
    counts = windows.groupBy(*keys).agg(
        *aliased_columns(uses="sum(copies)", holders="count(*)")
    )
    repeated_windows = checkpoint_and_release(counts.filter("uses > 1"))
    hot_keys = hot_among(repeated_windows, keys, "holders")
    matches = salted_join(
        windows, repeated_windows.select(*keys), keys, ["digest"], "inner", hot_keys
    )
    return matches.selectExpr(*_CONTENT_KEY, "start", f"start + {width} AS end")


def _search_shards(
    segments: pa.Table, search: RepeatSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Shard the segments without splitting anchor groups, and yield each shard's repeated spans."""
    anchor_bounds = find_run_boundaries(segments["anchor"].to_numpy())
    anchor_sizes = np.add.reduceat(
        pc.binary_length(segments["data"]).to_numpy(), anchor_bounds[:-1]
    )
    for start, end in chunk_by_weight(anchor_sizes, search.shard_bytes):
        shard = segments[anchor_bounds[start] : anchor_bounds[end]]
        data, offsets = flatten_bytes(shard["data"])
        window_counts = np.diff(offsets) - search.width + 1
        data = np.insert(data, offsets[1:], _SEPARATOR)
        segment_starts = offsets[:-1] + np.arange(len(shard))
        copy_counts = np.zeros(len(data), np.int8)
        copy_counts[concat_ranges(segment_starts, window_counts)] = np.minimum(
            shard["copies"].to_numpy(), 2
        ).repeat(window_counts)

        starts, ends = find_true_runs(
            _flag_repeated_windows(data, copy_counts, search.width)
        )
        segment_indices = np.searchsorted(segment_starts, starts, side="right") - 1
        yield pa.record_batch(
            {
                **{
                    name: shard[name].to_numpy()[segment_indices]
                    for name in _CONTENT_KEY
                },
                "start": (starts - segment_starts[segment_indices]).astype(np.int32),
                "end": (
                    ends - segment_starts[segment_indices] + search.width - 1
                ).astype(np.int32),
            }
        )


def _flag_repeated_windows(
    data: np.ndarray, copy_counts: np.ndarray, width: int
) -> np.ndarray:
    """Flag windows whose ``copy_counts``, summed over all identical windows, are at least 2."""
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        compute_permuted_lcp(data, suffix_array)[suffix_array] < width
    )
    group_totals = np.add.reduceat(
        copy_counts[suffix_array], group_starts, dtype=np.int64
    )
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = (group_totals > 1).repeat(
        np.diff(group_starts, append=len(data))
    )
    return is_repeated & (copy_counts > 0)


def _remove_spans(
    text: bytes, spans: list[dict[str, int]], whole_characters: bool
) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    parts = (text[start:end] for start, end in zip(starts, ends))
    if whole_characters:
        parts = (part.decode(errors="ignore").encode() for part in parts)
    return b"".join(parts)

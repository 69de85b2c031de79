"""Content-defined text segmentation that gives identical byte windows the same key.

A window's anchor is its minimizer, the n-gram with the smallest hash, as in Roberts et al.,
"Reducing Storage Requirements for Biological Sequence Comparison" (2004). It depends only on the
window's bytes, and adjacent windows usually share it. A segment is a run of consecutive windows
with the same anchor.
"""

import numpy as np
import pyarrow as pa

from duebook.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    to_list_array,
    find_run_boundaries,
)

SEGMENTS_TYPE = "array<struct<anchor: bigint, start: int, windows: int, uses: int>>"

# Periodic text has the same anchor throughout, so split it after roughly this many windows.
_PERIODIC_WINDOWS = 1024


def extract_segments(texts: pa.Array, width: int) -> pa.ListArray:
    """Group each text's ``width``-byte windows into segments, with each window in exactly one.

    ``uses`` counts the anchor's occurrences in a segment. Two windows can be equal only if their
    anchor occurs at least twice in the corpus.
    """
    data, offsets = flatten_bytes(texts)
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    ngram_size = 1 << (max(width // 3, 1).bit_length() - 1)
    hashes = _hash_ngrams(np.append(data, np.zeros(width, np.uint8)), ngram_size)
    anchor_positions = _sliding_argmin(hashes, width - ngram_size + 1)

    is_boundary = np.append(True, anchor_positions[1:] != anchor_positions[:-1])
    is_boundary[offsets] = is_boundary[offsets[:-1] + window_counts] = True
    bounds = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    starts = bounds[:-1] - offsets[text_indices]
    ends = bounds[1:] - offsets[text_indices]
    in_range = starts < window_counts[text_indices]
    text_indices = text_indices[in_range]
    starts = starts[in_range]
    ends = ends[in_range]
    anchors = hashes[anchor_positions[bounds[:-1][in_range]]].view(np.int64)

    segment_bounds = find_run_boundaries(
        text_indices, anchors, starts // _PERIODIC_WINDOWS
    )
    first = segment_bounds[:-1]
    last = segment_bounds[1:] - 1
    int_fields = (starts[first], ends[last] - starts[first], np.diff(segment_bounds))
    segments = pa.StructArray.from_arrays(
        [anchors[first], *(field.astype(np.int32) for field in int_fields)],
        ["anchor", "start", "windows", "uses"],
    )
    return to_list_array(
        segments, np.bincount(text_indices[first], minlength=len(texts))
    )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` bytes, doubling the hashed length on each pass."""
    hashes = (data + np.uint64(1)) * np.uint64(GOLDEN_GAMMA)
    length = 1
    while length < ngram_size:
        hashes = (
            hashes[:-length] * np.uint64(pow(GOLDEN_GAMMA, length, 2**64))
            + hashes[length:]
        )
        length *= 2
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing the upper 32 bits."""
    keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window_size - covered):
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys.astype(np.uint32)

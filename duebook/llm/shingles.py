"""64-bit word shingle hashes and MinHash sketches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.arrays import (
    PolynomialHasher,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    find_true_runs,
)

SKETCH_TOKENS = 128

_MINHASH_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in text order, and the count per text.

    Text is lowercased and split on ASCII whitespace. A text with fewer than ``width`` words,
    including an empty one, yields a single shingle.
    """
    terminated_texts = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast("string")), "", " "
    )
    data, offsets = flatten_bytes(terminated_texts)
    word_starts, word_ends = find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    word_hashes = PolynomialHasher(data)(word_starts, word_ends)

    text_bounds = np.searchsorted(word_starts, offsets)
    counts = np.maximum(np.diff(text_bounds) - width + 1, 1)
    shingle_starts = concat_ranges(text_bounds[:-1], counts)
    shingle_ends = np.minimum(shingle_starts + width, text_bounds[1:].repeat(counts))
    return PolynomialHasher(word_hashes)(shingle_starts, shingle_ends), counts


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, counts = shingle_hashes(texts, width)
    sorted_hashes = (
        np.sort(text_hashes)
        for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1])
    )
    return [
        text_hashes[np.append(True, text_hashes[1:] != text_hashes[:-1])]
        for text_hashes in sorted_hashes
    ]


def compute_minhash_sketches(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's 64-bit shingle digest and its MinHash sketch of ``SKETCH_TOKENS`` values.

    Two sketches match at each position with probability equal to the texts' Jaccard similarity.
    """
    hashes, counts = shingle_hashes(texts, width)
    offsets = lengths_to_offsets(counts)[:-1]
    hashes32 = hashes.astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(hashes32 * multiplier, offsets)
        for multiplier in _MINHASH_MULTIPLIERS
    ]
    return np.add.reduceat(hashes, offsets).view(np.int64), np.stack(
        min_hashes, axis=1, dtype="<u4"
    )

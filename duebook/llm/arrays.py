"""NumPy views of Arrow batches, and the ragged-array steps that the tasks share."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit numbers one to one onto numbers that look random."""
    values = (values ^ (values >> 30)) * np.uint64(_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MULTIPLIERS[1])
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return where each stretch starts when they are laid end to end, and then the total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the number of its stretch for each item of stretches laid end to end."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the positions of all the stretches, one stretch after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return where each run of equal keys starts, and then where the last one ends."""
    opens = np.zeros(len(keys[0]) + 1, bool)
    opens[[0, -1]] = True
    for key in keys:
        opens[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(opens)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and the ends of the maximal runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into runs that each weigh less than ``limit`` without their last item."""
    return pairwise(
        find_run_boundaries(lengths_to_offsets(weights)[:-1] // limit).tolist()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``limit`` bytes in a column. No value is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for first, end in chunk_by_weight(sizes, limit):
            yield batch.slice(first, end - first)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of texts or binaries laid end to end, and the offsets of the values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the binary values that lie between the byte ``offsets`` of an array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(items: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Return consecutive items as lists of the given lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths).astype(np.int32), items)


class PolynomialHasher:
    """Hashes any stretch of a sequence in constant time, from polynomial prefix sums."""

    def __init__(self, symbols: np.ndarray):
        self._powers = np.cumprod(np.full(len(symbols) + 1, GOLDEN_GAMMA, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(self._powers[:-1] * symbols, out=self._sums[1:])
        self._rescale = np.uint64(pow(GOLDEN_GAMMA, -len(symbols), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return 64-bit hashes that depend on the symbols alone, not on where they stand."""
        shift = self._powers[len(self._powers) - 1 - starts] * self._rescale
        polynomial = (self._sums[ends] - self._sums[starts]) * shift
        return mix64(polynomial + (ends - starts).astype(np.uint64))


def merge_components(
    roots: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Given the lowest member of each item's class, return it after linking some pairs."""
    roots = roots.copy()
    while (apart := roots[one] != roots[other]).any():
        one = roots[one[apart]]
        other = roots[other[apart]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots

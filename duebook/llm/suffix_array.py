"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) construction for one shard.

Sorting follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (DCC 2009). The PLCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (CPM 2009).
"""

import numpy as np

from duebook.llm.arrays import lengths_to_offsets, concat_ranges, find_run_boundaries

# One vectorised step costs about as much as placing this many suffixes sequentially.
_SUFFIXES_PER_WAVE = 300


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def compute_permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``order``, indexed by text position.

    Most values are the previous value minus one. Only the irreducible ones need byte comparisons.
    """
    size = len(data)
    predecessor = np.empty(size, np.int32)
    predecessor[order] = np.append(size, order[:-1])
    padded = np.append(data, np.zeros(8, np.uint8))
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessor[1:] == predecessor[:-1] + 1) & (
        padded[predecessor[:-1]] == data[:-1]
    )

    irreducible = np.flatnonzero(~is_reducible)
    match_ends = irreducible.copy()
    shift = predecessor[irreducible] - irreducible
    limit = size - np.maximum(shift, 0)
    for step in (8, 1):
        windows = np.ndarray(size + 1, f"u{step}", padded, strides=(1,))
        active = np.arange(len(irreducible))
        while len(active):
            pos = match_ends[active]
            active = active[
                (pos + step <= limit[active])
                & (windows[pos] == windows[pos + shift[active]])
            ]
            match_ends[active] += step

    ends = np.zeros(size, np.int32)
    ends[irreducible] = match_ends
    return np.maximum.accumulate(ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a symbol array that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    induce = _InducedSorter(text, is_s_type)

    initial_order = induce(lms_positions)
    sorted_lms = initial_order[is_lms[initial_order]]
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return induce(sorted_lms)


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: those smaller than the next suffix, plus the last one."""
    bounds = find_run_boundaries(text)
    symbols = text[bounds[:-1]]
    return np.append(symbols[:-1] < symbols[1:], True).repeat(np.diff(bounds))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, ordered: np.ndarray
) -> np.ndarray:
    """Rank the leftmost S-type (LMS) substrings, giving equal substrings the same rank."""
    by_position = np.zeros(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position[ordered]

    differs = np.append(False, lengths[1:] != lengths[:-1])
    tied = np.flatnonzero(~differs)[1:]
    current, previous = (
        text[concat_ranges(ordered[indices], lengths[tied])]
        for indices in (tied, tied - 1)
    )
    differs[tied] = np.logical_or.reduceat(
        current != previous, lengths_to_offsets(lengths[tied])[:-1]
    )
    by_position[ordered] = np.cumsum(differs)
    return by_position[lms_positions]


class _InducedSorter:
    """Induces the order of all suffixes from the order of the LMS suffixes.

    A left-to-right scan places each L-type suffix once its successor in the text has been visited.
    The same scan over the reversed array then places the S-type suffixes. A slot holding 0 induces
    nothing, so 0 also marks an empty slot.
    """

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        self._sizes = np.bincount(text)
        self._larger_counts = np.bincount(text[~is_s_type], minlength=len(self._sizes))
        no_bucket = text.dtype.type(-1)
        reversed_buckets = len(self._sizes) - 1 - text
        self._larger_bucket = np.append(
            no_bucket, np.where(is_s_type, no_bucket, text)[:-1]
        )
        self._smaller_bucket = np.append(
            no_bucket, np.where(is_s_type, reversed_buckets, no_bucket)[:-1]
        )
        max_steps = (
            np.count_nonzero(self._sizes) + np.diff(find_run_boundaries(text)).max()
        )
        self._in_waves = max_steps * _SUFFIXES_PER_WAVE < len(text)

    def __call__(self, seeds: np.ndarray) -> np.ndarray:
        bounds = lengths_to_offsets(self._sizes)
        symbols = self._text[seeds]
        counts = np.bincount(symbols, minlength=len(self._sizes))
        slots = np.zeros(len(self._text), np.int32)
        slots[concat_ranges(bounds[1:] - counts, counts)] = seeds[
            np.argsort(symbols, kind="stable")
        ]
        self._scan(slots, self._sizes, self._larger_counts, self._larger_bucket)

        # The sentinel suffix has its own bucket and is seeded, never induced.
        slots = slots[::-1].copy()
        s_type_counts = self._sizes - self._larger_counts
        s_type_counts[0] = 0
        self._scan(slots, self._sizes[::-1], s_type_counts[::-1], self._smaller_bucket)
        return slots[::-1]

    def _scan(
        self,
        slots: np.ndarray,
        sizes: np.ndarray,
        due: np.ndarray,
        predecessor_buckets: np.ndarray,
    ) -> None:
        """Fill the first ``due`` slots of each bucket with the predecessors of scanned suffixes."""
        heads = lengths_to_offsets(sizes)[:-1]
        if self._in_waves:
            _induce_vectorized(slots, heads, heads + due, predecessor_buckets)
        else:
            _induce_sequential(slots.data, heads.tolist(), predecessor_buckets.data)


def _induce_sequential(
    slots: memoryview, heads: list[int], predecessor_buckets: memoryview
) -> None:
    for position in slots:
        bucket = predecessor_buckets[position]
        if bucket >= 0:
            slots[heads[bucket]] = position - 1
            heads[bucket] += 1


def _induce_vectorized(
    slots: np.ndarray,
    heads: np.ndarray,
    ends: np.ndarray,
    predecessor_buckets: np.ndarray,
) -> None:
    """Induce suffixes in batches, each scanning up to the first slot that is yet to be filled."""
    scan_offset = 0
    while len(pending_heads := heads[heads < ends]):
        positions = slots[scan_offset : pending_heads[0]]
        scan_offset = pending_heads[0]
        buckets = predecessor_buckets[positions]
        positions = positions[buckets >= 0]
        buckets = buckets[buckets >= 0]
        counts = np.bincount(buckets, minlength=len(heads))
        slots[concat_ranges(heads, counts)] = (
            positions[np.argsort(buckets, kind="stable")] - 1
        )
        heads += counts

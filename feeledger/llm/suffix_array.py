"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, DCC 2009) and permuted LCP arrays.

A text is an array of non-negative integer symbols terminated by a unique sentinel, 0.
"""

import numpy as np

from feeledger.llm.support.arrays import lengths_to_offsets, concat_ranges, find_runs

_COMPARISON_BATCH_SIZE = 1 << 18
_FEWEST_INDUCED = 128
_MOST_INDUCED = 1 << 14
# Marks a slot that the current pass has not filled yet.
_PENDING = -1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the text's suffixes in lexicographic order, in linear time."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    # Use the smallest dtype, since NumPy radix-sorts integers of up to 16 bits.
    text = text.astype(np.min_scalar_type(text.max()))
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_starts = np.flatnonzero(is_lms)

    # Inducing from unsorted leftmost S-type (LMS) suffixes sorts them by their LMS substrings.
    partially_sorted = _induced_sort(text, is_s_type, lms_starts)
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        partially_sorted[is_lms[partially_sorted]]
    ]
    ranks = _rank_lms_substrings(text, lms_starts, order)
    if ranks.max() + 1 < len(ranks):
        order = suffix_array(ranks)
    return _induced_sort(text, is_s_type, lms_starts[order])


def compute_permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix (LCP) length with its suffix array predecessor.

    When both suffixes are preceded by the same symbol, the value is the previous one minus 1, so only
    the remaining (irreducible) positions are compared (Kärkkäinen, Manzini and Puglisi, CPM 2009).
    """
    prev_suffix = np.zeros_like(suffixes)
    prev_suffix[suffixes[1:]] = suffixes[:-1]
    prev_symbol = np.roll(text, 1)
    irreducible = np.flatnonzero((prev_symbol != prev_symbol[prev_suffix])[:-1])
    positions = np.arange(len(text), dtype=np.int32)
    match_ends = positions.copy()
    match_ends[irreducible] += _common_prefix_lengths(
        text,
        irreducible,
        prev_suffix[irreducible],
        np.full(len(irreducible), len(text)),
    )
    return np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols takes the type of its last position."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at the ends of their buckets, then induce the order of the L-type and S-type suffixes."""
    sizes = np.bincount(
        2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    bucket_bounds = lengths_to_offsets(sizes)[::2]
    is_l_slot = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    lms_starts = lms_starts[np.argsort(text[lms_starts], kind="stable")]
    lms_counts = np.bincount(text[lms_starts], minlength=len(bucket_bounds) - 1)
    # Slots that stay empty during a pass hold suffix 0, which induces nothing.
    suffixes = is_l_slot * np.int32(_PENDING)
    suffixes[concat_ranges(bucket_bounds[1:] - lms_counts, lms_counts)] = lms_starts
    _induce_pass(suffixes, np.roll(text * ~is_s_type, 1), bucket_bounds[:-1].copy())

    suffixes[1:][~is_l_slot[1:]] = _PENDING
    reversed_suffixes = suffixes[::-1].copy()
    _induce_pass(
        reversed_suffixes, np.roll(text * is_s_type, 1), len(text) - bucket_bounds[1:]
    )
    return reversed_suffixes[::-1].copy()


def _induce_pass(
    suffixes: np.ndarray, predecessor_buckets: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan `suffixes` in place, writing suffix i - 1 to its bucket's next free slot (`bucket_heads`) for each suffix i.

    Bucket 0 means there is nothing to induce. Suffixes before the first pending slot are independent
    of each other, so they are processed as one vectorized batch. For small batches, as in a long run
    of one symbol, a scalar loop is faster.
    """
    suffix_view, bucket_view, head_view = map(
        memoryview, (suffixes, predecessor_buckets, bucket_heads)
    )
    pos = 0
    while pos < len(suffixes):
        batch = suffixes[pos : pos + _MOST_INDUCED]
        batch = batch[: (batch == _PENDING).argmax() or None]
        if len(batch) < _FEWEST_INDUCED:
            for suffix in suffix_view[pos : pos + _FEWEST_INDUCED]:
                if bucket := bucket_view[suffix]:
                    suffix_view[head_view[bucket]] = suffix - 1
                    head_view[bucket] += 1
        else:
            buckets = predecessor_buckets.take(batch)
            order = buckets.argsort(kind="stable")[
                len(batch) - np.count_nonzero(buckets) :
            ]
            buckets = buckets.take(order)
            starts, ends = find_runs(buckets)
            used_buckets = buckets.take(starts)
            counts = ends - starts
            first_slots = bucket_heads.take(used_buckets)
            suffixes[(first_slots - starts).repeat(counts) + np.arange(len(order))] = (
                batch.take(order) - 1
            )
            bucket_heads[used_buckets] = first_slots + counts
        pos += max(len(batch), _FEWEST_INDUCED)


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given their sorted order."""
    lengths = np.append(np.diff(lms_starts) + 1, 1)[order]
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    is_distinct = np.ones(len(order), bool)
    lcp = _common_prefix_lengths(
        text,
        lms_starts[order[candidates]],
        lms_starts[order[candidates - 1]],
        lengths[candidates],
    )
    is_distinct[candidates] = lcp < lengths[candidates]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_distinct) - 1
    return ranks


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes. Comparison may stop early once `limits` is reached."""
    lengths = np.zeros(len(left), np.int32)
    active = np.arange(len(left))
    depth = 0
    while len(active):
        offsets = np.arange(
            depth,
            depth + max(1, min(depth // 2, _COMPARISON_BATCH_SIZE // len(active))),
        )[:, None]
        is_equal = text.take(left[active] + offsets, mode="clip") == text.take(
            right[active] + offsets, mode="clip"
        )
        lengths[active] += (
            np.logical_and.accumulate(is_equal).sum(axis=0)
            if len(offsets) > 1
            else is_equal[0]
        )
        depth += len(offsets)
        active = active[is_equal.all(axis=0) & (depth < limits[active])]
    return lengths

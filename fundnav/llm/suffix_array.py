"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of one shard of text, to a fixed depth.

Only S-type suffixes (those smaller than their successor) are sorted directly. The order of the remaining, L-type
suffixes is induced from them in a single scan over the first-byte buckets.
"""

from itertools import pairwise

import numpy as np

from fundnav.llm.arrays import run_start_mask, group_offsets, expand_ranges


def _pad_text(data: np.ndarray, depth: int) -> np.ndarray:
    """Append an S-type sentinel suffix, plus padding so that reads past it stay in bounds."""
    return np.concatenate(
        [data, np.frombuffer(b"\0\1".ljust(depth + 10, b"\0"), np.uint8)]
    )


def _sliding_view(text: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of the text with one overlapping ``dtype`` value at every byte position."""
    return np.ndarray(
        len(text) - np.dtype(dtype).itemsize + 1, dtype, text, strides=(1,)
    )


def _classify_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the S-type mask and, at the last byte of each run of equal bytes, the number of preceding bytes in the run."""
    is_s_type = np.append(text[:-1] < text[1:], False)
    repeat_counts = np.zeros(len(text), np.int32)
    ties = np.flatnonzero(text[:-1] == text[1:])
    run_offsets = group_offsets(ties - np.arange(len(ties)))
    run_ends = ties[run_offsets[1:] - 1] + 1
    run_lengths = np.diff(run_offsets)
    is_s_type[ties] = np.repeat(is_s_type[run_ends], run_lengths)
    repeat_counts[run_ends] = run_lengths
    return is_s_type, repeat_counts


def _sort_directly(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their leading bytes as integers, then break the few remaining ties with a string sort.

    NumPy's sort is much faster than argsort on plain integers, so each key packs the suffix's tie group, its next
    bytes and its index.
    """
    words = _sliding_view(text, ">u8")
    tied_indices = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    sorted_depth = 0
    for _ in range(3):
        if not len(tied_indices) or sorted_depth >= depth:
            return suffixes
        index_bits = len(tied_indices).bit_length()
        group_bits = int(group_ids[-1]).bit_length()
        width = (64 - index_bits - group_bits) // 8
        tied_suffixes = suffixes[tied_indices]
        keys = (
            group_ids << 8 * width
            | words[tied_suffixes + sorted_depth] >> 64 - 8 * width
        ) << index_bits
        keys |= np.arange(len(tied_indices), dtype=np.uint64)
        keys.sort()
        suffixes[tied_indices] = tied_suffixes[
            (keys & (1 << index_bits) - 1).view(np.int64)
        ]
        is_group_start = run_start_mask(keys >> index_bits)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied_indices = tied_indices[still_tied]
        group_ids = np.cumsum(is_group_start[still_tied], dtype=np.uint64)
        sorted_depth = sorted_depth + width
    tied_suffixes = suffixes[tied_indices]
    suffixes[tied_indices] = tied_suffixes[
        np.argsort(_sliding_view(text, f"S{depth}")[tied_suffixes], kind="stable")
    ]
    return suffixes


def _induced_sort(
    text: np.ndarray,
    sorted_s_suffixes: np.ndarray,
    is_l_type: np.ndarray,
    repeat_counts: np.ndarray,
) -> np.ndarray:
    """Scan the buckets in ascending order, appending each suffix's predecessor to its own bucket if it is in ``is_l_type``."""
    bucket_offsets = np.searchsorted(
        text.take(sorted_s_suffixes), np.arange(257, dtype=np.uint16)
    )
    # Target bucket for each suffix's predecessor. A target is always a later bucket, so 0 can mean no target.
    targets = np.zeros_like(text)
    targets[1:] = text[:-1] * (is_l_type[:-1] & (text[:-1] > text[1:]))
    pending = [[] for _ in range(256)]
    sorted_buckets = [sorted_s_suffixes[:0]]
    for byte in range(256):
        bucket = sorted_s_suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]]
        if pending[byte]:
            induced = np.concatenate(pending[byte])
            # Runs of this byte induce into the same bucket: first the second-to-last byte of every run, and so on.
            run_ends = induced.compress(repeat_counts.take(induced) > 0)
            steps = expand_ranges(np.ones_like(run_ends), repeat_counts[run_ends])
            run_suffixes = (np.repeat(run_ends, repeat_counts[run_ends]) - steps)[
                np.argsort(steps, kind="stable")
            ]
            bucket = np.concatenate([induced, run_suffixes, bucket])
        if not len(bucket):
            continue
        sorted_buckets.append(bucket)
        bucket_targets = targets.take(bucket)
        target_order = np.argsort(bucket_targets, kind="stable")
        bucket_targets = bucket_targets.take(target_order)
        predecessors = bucket.take(target_order) - 1
        offsets = group_offsets(bucket_targets)
        for target, (start, stop) in zip(
            bucket_targets[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if target:
                pending[target].append(predecessors[start:stop])
    return np.concatenate(sorted_buckets)


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each suffix must be at least that long."""
    text = _pad_text(data, depth)
    is_s_type, repeat_counts = _classify_suffixes(text)
    is_requested = np.zeros(len(text), bool)
    is_requested[starts] = True
    # An L-type suffix is induced from its successor, so include successors up to the next S-type suffix.
    is_included = is_requested.copy()
    successors = (
        np.flatnonzero(is_requested[:-1] & ~is_s_type[:-1] & ~is_requested[1:]) + 1
    )
    while len(successors):
        is_included[successors] = True
        successors = (
            successors[~is_s_type[successors] & ~is_included[successors + 1]] + 1
        )
    order = _induced_sort(
        text,
        _sort_directly(text, np.flatnonzero(is_included & is_s_type), depth),
        is_included & ~is_s_type,
        repeat_counts,
    )
    return order.compress(is_requested.take(order))


def _count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching leading bytes in each pair of little-endian words."""
    difference = left ^ right
    return np.bitwise_count(~difference & (difference - 1)) >> 3


def common_prefix_lengths(
    data: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP array: how many bytes, up to ``depth``, each suffix in ``order`` shares with the previous one."""
    words = _sliding_view(_pad_text(data, depth), "<u8").copy()
    lcp = np.zeros(len(order), np.int32)
    first_words = words.take(order)
    lcp[1:] = _count_matching_bytes(first_words[:-1], first_words[1:])
    active_pairs = np.flatnonzero(lcp == 8)
    for offset in range(8, depth, 8):
        matched_bytes = _count_matching_bytes(
            words[offset:].take(order.take(active_pairs - 1)),
            words[offset:].take(order.take(active_pairs)),
        )
        lcp[active_pairs] = np.int32(offset) + matched_bytes
        active_pairs = active_pairs.compress(matched_bytes == 8)
    return np.minimum(lcp, depth)

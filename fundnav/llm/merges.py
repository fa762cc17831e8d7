"""Apply BPE merge rules to batches of text fragments."""

import heapq
from collections.abc import Mapping
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa

from fundnav.llm.arrays import lengths_to_offsets, expand_ranges, to_bytes

# Fragments up to this many bytes are merged in vectorized rounds, one merge each per round. Longer ones use a heap.
_SHORT_FRAGMENT_LENGTH = 48

# Sentinel that separates fragments and replaces any symbol merged into its left neighbor.
_GAP = -1
_NO_MERGE = -1


def byte_alphabet() -> dict[str, int]:
    """Map token characters to bytes. Printable non-space bytes represent themselves; the rest start at U+0100."""
    extra_code_points = count(256)
    return {
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(extra_code_points)
        ): byte
        for byte in range(256)
    }


class BpeModel:
    """The ``model`` section of a tokenizer file. Fragments found in ``whole_tokens`` map directly to that token ID."""

    def __init__(self, model: dict, whole_tokens: Mapping[bytes, int]):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._byte_ids = np.array([vocab[char] for char in byte_alphabet()])
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in byte_alphabet()]
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._whole_tokens = whole_tokens

    def encode(self, fragments: pa.Array) -> pa.Array:
        """Return the token IDs of each fragment. Fragments must be non-empty."""
        data, offsets = to_bytes(fragments)
        symbols = np.insert(self._byte_ids[data], offsets, _GAP)
        boundaries = offsets + np.arange(len(offsets))
        symbols[boundaries[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        starts = boundaries[:-1] + 1
        lengths = np.diff(offsets)
        for token, token_id in self._whole_tokens.items():
            if (idx := fragments.index(token).as_py()) >= 0:
                symbols[starts[idx] : boundaries[idx + 1]] = [token_id] + [_GAP] * (
                    len(token) - 1
                )
        is_short = lengths <= _SHORT_FRAGMENT_LENGTH
        self._merge_short(symbols, starts[is_short], lengths[is_short])
        for idx in np.flatnonzero(~is_short):
            fragment = symbols[boundaries[idx] : boundaries[idx + 1] + 1]
            fragment[:] = self._merge_long(fragment.tolist())
        token_positions = np.flatnonzero(symbols != _GAP)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, boundaries),
            symbols[token_positions].astype(np.int32),
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply each fragment's lowest-rank merge in place, leftmost on ties, until no merges remain."""
        next_pos = np.arange(1, len(symbols) + 1)
        prev_pos = np.arange(-1, len(symbols) - 1)

        def get_candidates(positions: np.ndarray) -> np.ndarray:
            """Pack merge rank and position into one sort key. It is unsigned so that ``_NO_MERGE`` sorts last."""
            ranks = self._pairs.get_indexer(
                symbols[positions] << 32 | symbols[next_pos[positions]]
            )
            return (ranks << 32 | positions).view(np.uint64)

        candidates = get_candidates(np.arange(len(symbols) - 1))
        while len(starts):
            best = np.minimum.reduceat(
                candidates[expand_ranges(starts, lengths)],
                lengths_to_offsets(lengths)[:-1],
            ).view(np.int64)
            active = np.flatnonzero(best >> 32 != _NO_MERGE)
            starts = starts[active]
            lengths = lengths[active]
            best = best[active]
            left = best & 0xFFFFFFFF
            right = next_pos[left]
            symbols[left], symbols[right], candidates[right] = (
                self._merged[best >> 32],
                _GAP,
                np.iinfo(np.uint64).max,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            candidates[left], candidates[prev_pos[left]] = get_candidates(
                left
            ), get_candidates(prev_pos[left])

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply merges to a single ``_GAP``-delimited fragment in O(n log n), in the same order as ``_merge_short``."""
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))
        candidates = []

        def push_candidate(position: int) -> None:
            if (
                pair := symbols[position] << 32 | symbols[next_pos[position]]
            ) in self._pairs:
                heapq.heappush(candidates, (self._pairs.get_loc(pair), position, pair))

        for position in range(len(symbols) - 1):
            push_candidate(position)
        while candidates:
            rank, left, pair = heapq.heappop(candidates)
            right = next_pos[left]
            if pair == symbols[left] << 32 | symbols[right]:
                symbols[left], symbols[right] = int(self._merged[rank]), _GAP
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols

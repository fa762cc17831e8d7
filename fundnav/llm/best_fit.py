"""Best-fit decreasing bin packing, computed on a histogram of chunk lengths instead of on individual chunks.

The best-fit sequence for a chunk remains the best fit for further chunks of that length until no more fit. Ranges of
equally full sequences can therefore be filled in one step, with the same result as placing chunks one at a time. Each
length splits at most two ranges, so the number of steps is bounded by the capacity, regardless of the chunk count.
"""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np


class _OpenSequences:
    """Ranges of sequences indexed by free space. A segment tree stores the number of ranges under each node."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._first_leaf)
        self._by_room = defaultdict(list)

    def put(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._by_room[free_space].append(sequences)
            self._count(free_space, 1)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a range with the least free space that fits ``length``, and return ``(free_space, range)``."""
        node = self._first_leaf + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            node += 1
        while node < self._first_leaf:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        free_space = node - self._first_leaf
        self._count(free_space, -1)
        return free_space, self._by_room[free_space].pop()

    def _count(self, free_space: int, delta: int) -> None:
        node = self._first_leaf + free_space
        while node:
            self._counts[node] += delta
            node //= 2


class PackingPlan:
    """An assignment of chunks to sequences, built from the chunk count for each length from 1 to ``capacity``."""

    def __init__(self, counts_by_length: Mapping[int, int], capacity: int):
        if not all(0 < length <= capacity for length in counts_by_length):
            raise ValueError(
                f"Pieces must be 1 to {capacity} tokens long; cut longer documents first."
            )
        self._longer_pieces = np.zeros(capacity + 1, np.int64)
        steps = []
        num_placed = 0
        sequences = _OpenSequences(capacity)
        sequences.put(capacity, range(sum(counts_by_length.values())))
        for length, remaining in sorted(counts_by_length.items(), reverse=True):
            self._longer_pieces[length] = num_placed
            while remaining:
                free_space, best_fit = sequences.take_tightest(length)
                per_sequence = min(free_space // length, remaining)
                num_filled = min(len(best_fit), remaining // per_sequence)
                sequences.put(free_space, best_fit[num_filled:])
                sequences.put(free_space - per_sequence * length, best_fit[:num_filled])
                steps.append(
                    (num_placed, best_fit.start, per_sequence, capacity - free_space)
                )
                num_placed = num_placed + per_sequence * num_filled
                remaining = remaining - per_sequence * num_filled
        self._steps = np.array(steps, np.int64).reshape(-1, 4).T

    def locate(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's sequence and offset in it, given its zero-based rank among chunks of equal length."""
        indices = self._longer_pieces[lengths] + ranks
        start, first_sequence, per_sequence, used = self._steps[
            :, np.searchsorted(self._steps[0], indices, "right") - 1
        ]
        sequence, slot = np.divmod(indices - start, per_sequence)
        return first_sequence + sequence, used + slot * lengths

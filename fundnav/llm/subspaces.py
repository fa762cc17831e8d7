"""Subspace partitioning and candidate search for the pigeonhole join, on a batch or tile of equal-length vectors.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2 - 2t. A rotation preserves that
distance and spreads it over all coordinates. When split into m equal blocks, two such vectors have a squared distance
of at most (2 - 2t) / m in at least one block. For some such block, they are also within twice that bound over the block
and the next one (Qin and Xiao, 2018). Unrelated vectors almost never satisfy both bounds, so sixteen bytes per vector
are enough to find the candidate pairs in a cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

BLOCK_DIMENSIONS = 8

# Root mean square that rotated coordinates are scaled to, chosen to suit int8 quantization.
_SPREAD = 32

_ROWS_PER_BATCH = 256


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row exactly, by a power of two, so its squares neither overflow nor underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_and_rotate(vectors: np.ndarray) -> np.ndarray:
    """Normalize the vectors, pad them to whole blocks, and rotate them with seeded sign flips and Hartley transforms."""
    points = rescale_rows(vectors)
    points = np.pad(
        points / np.linalg.norm(points, axis=1, keepdims=True),
        [(0, 0), (0, -points.shape[1] % BLOCK_DIMENSIONS)],
    )
    for signs in np.random.default_rng(0).choice([-1, 1], (3, points.shape[1])):
        spectrum = np.fft.fft(points * signs, norm="ortho")
        points = spectrum.real - spectrum.imag
    return points * _SPREAD * math.sqrt(points.shape[1])


def _search_radius(threshold: float, num_blocks: int) -> float:
    """Return the distance bound over ``num_blocks`` blocks, plus a small tolerance for rounding errors."""
    return (
        _SPREAD * math.sqrt((2 - 2 * threshold) * num_blocks * BLOCK_DIMENSIONS) + 1e-3
    )


@dataclass(frozen=True)
class SubspaceGrid:
    """Partitions each block into cells using up to ``cuts`` hyperplanes, assigned round-robin to its axes.

    A cell ID encodes the block index, followed by the interval index on each axis.
    """

    threshold: float
    cuts: int

    def place(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign rows to grid cells and return the row indices, cell IDs and quantized codes.

        A row is assigned to every cell within half the search radius, since its midpoint with a match can lie in any
        of them. Its code is the coordinates of the cell's block and the next block, rounded and clipped to int8.
        """
        num_blocks = points.shape[1] // BLOCK_DIMENSIONS
        half_radius = _search_radius(self.threshold, 1) / 2
        subvectors = points.reshape(-1, BLOCK_DIMENSIONS)
        subvector_ids = np.arange(len(points) * num_blocks)
        cell_ids = subvector_ids % num_blocks
        partial_sq_dists = np.zeros(len(subvector_ids))
        for axis, edges in enumerate(self._edges()):
            values = subvectors[subvector_ids, axis, None]
            sq_dists = (
                partial_sq_dists[:, None]
                + (values - np.clip(values, edges[:-1], edges[1:])) ** 2
            )
            in_range, intervals = np.nonzero(sq_dists <= half_radius**2)
            subvector_ids = subvector_ids[in_range]
            cell_ids = cell_ids[in_range] * (len(edges) - 1) + intervals
            partial_sq_dists = sq_dists[in_range, intervals]
        quantized = np.rint(points).clip(-128, 127).astype(np.int8)
        codes = np.hstack(
            [
                quantized.reshape(-1, BLOCK_DIMENSIONS),
                np.roll(quantized, -BLOCK_DIMENSIONS, axis=1).reshape(
                    -1, BLOCK_DIMENSIONS
                ),
            ]
        )
        return subvector_ids // num_blocks, cell_ids, codes[subvector_ids]

    def _edges(self) -> list[np.ndarray]:
        """Return each axis's interval edges, at coordinate quantiles. No interval is narrower than the search radius."""
        distribution = NormalDist(0, _SPREAD)
        max_intervals = max(
            int(1 / (distribution.pdf(0) * _search_radius(self.threshold, 1))), 1
        )
        interval_counts = [
            min(len(range(axis, self.cuts, BLOCK_DIMENSIONS)) + 1, max_intervals)
            for axis in range(BLOCK_DIMENSIONS)
        ]
        return [
            np.array([-np.inf, *distribution.quantiles(count), np.inf])
            for count in interval_counts
        ]


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left * left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + (right * right).sum(axis=1)
    )


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Range-join two sets of codes with a sweep along the first axis, yielding batches of matching row indices.

    Rounding adds at most 1 to the distance on each axis and clipping adds nothing, so there are no false negatives.
    """
    one_block_radius, two_block_radius = (
        _search_radius(threshold, num_blocks) + math.sqrt(num_blocks * BLOCK_DIMENSIONS)
        for num_blocks in (1, 2)
    )
    left_order = np.argsort(left[:, 0])
    right_order = np.argsort(right[:, 0])
    left = left[left_order].astype(np.float32)
    right = right[right_order].astype(np.float32)
    for start in range(0, len(left), _ROWS_PER_BATCH):
        left_batch = left[start : start + _ROWS_PER_BATCH]
        right_start, right_stop = np.searchsorted(
            right[:, 0],
            [left_batch[0, 0] - one_block_radius, left_batch[-1, 0] + one_block_radius],
        )
        is_close = (
            _squared_distances(
                left_batch[:, :BLOCK_DIMENSIONS],
                right[right_start:right_stop, :BLOCK_DIMENSIONS],
            )
            <= one_block_radius**2
        )
        candidates = np.flatnonzero(is_close.any(axis=0))
        rows, columns = np.nonzero(
            is_close[:, candidates]
            & (
                _squared_distances(left_batch, right[right_start + candidates])
                <= two_block_radius**2
            )
        )
        yield left_order[start + rows], right_order[right_start + candidates[columns]]

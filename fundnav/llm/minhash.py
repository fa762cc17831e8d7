"""Word shingling, min-max hash signatures (Ji et al., 2013) and exact Jaccard verification for batches of texts."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from fundnav.llm.arrays import (
    WHITESPACE,
    run_start_mask,
    lengths_to_offsets,
    owners,
    expand_ranges,
    splitmix64,
    split_words,
    to_bytes,
)


def _hash_words(vocabulary: pa.Array) -> np.ndarray:
    data, offsets = to_bytes(vocabulary)
    lengths = np.diff(offsets)
    multipliers = splitmix64(np.arange(1, lengths.max(initial=0) + 1))[
        expand_ranges(np.zeros_like(lengths), lengths)
    ]
    return np.add.reduceat(multipliers * (data + np.uint64(1)), offsets[:-1])


class Shingles:
    """The ``size``-word shingles of each text. Shorter texts yield one shingle of all words; empty texts yield none."""

    def __init__(self, texts: pa.Array, size: int):
        self._words = split_words(texts, WHITESPACE)
        ids, offsets, _ = self._words
        lengths = np.diff(offsets)
        counts = np.maximum(lengths - size + 1, lengths > 0)
        padded = np.insert(ids + 1, np.repeat(offsets[1:], size - 1), 0)
        starts = expand_ranges(
            offsets[:-1] + np.arange(len(texts)) * (size - 1), counts
        )
        self._columns = [padded[starts + i] for i in range(size)]
        self.offsets = lengths_to_offsets(counts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each shingle, grouped by text. Hashes are stable across batches."""
        word_hashes = np.insert(_hash_words(self._words.vocabulary), 0, 0)
        hashes = np.zeros(self.offsets[-1], np.uint64)
        for column in self._columns:
            hashes = splitmix64(hashes + word_hashes[column])
        return hashes

    def incidence(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (shingle ID, text ID) pairs. Shingle IDs encode word IDs, so cannot collide."""
        n_texts = len(self.offsets) - 1
        vocab_size = len(self._words.vocabulary) + 1
        codes = np.zeros(self.offsets[-1], np.int64)
        upper_bound = 1
        for column, radix in [
            *((column, vocab_size) for column in self._columns),
            (owners(self.offsets), n_texts),
        ]:
            if upper_bound * radix >= 1 << 63:
                codes, upper_bound = pa.array(
                    codes
                ).dictionary_encode().indices.to_numpy().astype(np.int64), len(codes)
            codes = codes * radix + column
            upper_bound = upper_bound * radix
        codes.sort()
        return np.divmod(codes[run_start_mask(codes)], n_texts)


def _shared_shingle_bitsets(
    shingle_ids: np.ndarray, text_ids: np.ndarray, texts: int
) -> np.ndarray:
    """Build one bitset per text over the shingles that occur in at least two texts."""
    is_first = run_start_mask(shingle_ids)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    bit_indices = np.cumsum(is_first[is_shared])
    bitsets = np.zeros((texts, bit_indices.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        text_ids[is_shared] * bitsets.shape[1] + bit_indices // 64,
        1 << (bit_indices % 64).astype(np.uint64),
    )
    return bitsets


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hash LSH with enough bands to keep the false negative rate at ``threshold`` within ``miss_rate``."""

    shingle_words: int
    threshold: Fraction
    band_rows: int
    miss_rate: float

    @property
    def permutations(self) -> int:
        """Number of permutations required. Each yields a minimum and a maximum, so it serves two bands."""
        band_miss_prob = max(
            1 - float(self.threshold) ** self.band_rows, self.miss_rate
        )
        return self.band_rows * math.ceil(
            math.log(self.miss_rate) / math.log(band_miss_prob) / 2
        )

    def signatures(self, shingles: Shingles) -> np.ndarray:
        """Return one signature column per text with shingles: the minima of all permutations, then the maxima."""
        hashes = shingles.hashes().astype(np.uint32) | 1
        starts = shingles.offsets[:-1][np.diff(shingles.offsets) > 0]
        min_max = np.empty((2, self.permutations, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for i, multiplier in enumerate(
            splitmix64(np.arange(1, self.permutations + 1)).astype(np.uint32) | 1
        ):
            np.multiply(hashes, multiplier, out=permuted)
            min_max[:, i] = np.minimum.reduceat(permuted, starts), np.maximum.reduceat(
                permuted, starts
            )
        return np.concatenate(min_max)

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's distinct shingle count and band keys. A band's rows come from different permutations."""
        shingles = Shingles(texts, self.shingle_words)
        sizes = np.bincount(shingles.incidence()[1], minlength=len(texts))
        signatures = self.signatures(shingles)
        band_keys = splitmix64(np.arange(len(signatures) // self.band_rows))[:, None]
        for row in range(self.band_rows):
            band_keys = splitmix64(band_keys + signatures[row :: self.band_rows])
        return [
            sizes,
            pa.ListArray.from_arrays(
                lengths_to_offsets((sizes > 0) * len(band_keys)),
                band_keys.T.ravel().view(np.int64),
            ),
        ]

    def shingle_hashes(self, texts: pa.Array) -> list:
        shingles = Shingles(texts, self.shingle_words)
        return [
            [
                np.unique(text_hashes)
                for text_hashes in np.split(
                    shingles.hashes().view(np.int64), shingles.offsets[1:-1]
                )
            ]
        ]

    def link(self, tile: pa.Table) -> pa.Table:
        """Merge a tile's components whose texts share a band and meet the Jaccard threshold.

        Returns edges from each merged component to the smallest component in its group.
        """
        shingle_ids, text_ids = Shingles(
            tile["text"].combine_chunks(), self.shingle_words
        ).incidence()
        sizes = np.bincount(text_ids)
        bitsets = _shared_shingle_bitsets(shingle_ids, text_ids, len(tile))
        bands = (
            tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        initial_components = tile["component"].to_numpy()
        slices = tile["slice"].to_numpy()
        components = initial_components.copy()
        is_pending = slices == tile["high"][0].as_py()
        for row in np.flatnonzero(slices == tile["low"][0].as_py()):
            is_pending[row] = False
            candidates = np.flatnonzero(is_pending & (components != components[row]))
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            if len(candidates):
                intersection = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
                    axis=1, dtype=np.int64
                )
                union = sizes[candidates] + sizes[row] - intersection
                matches = candidates[
                    intersection * self.threshold.denominator
                    >= union * self.threshold.numerator
                ]
                to_merge = components[np.append(matches, row)]
                components[np.isin(components, to_merge)] = to_merge.min()
        return pa.table(
            {
                "a": initial_components[initial_components != components],
                "b": components[initial_components != components],
            }
        )

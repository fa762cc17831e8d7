"""Find periodic runs (consecutive repeats of a word sequence) using online sparse dynamic programming over diagonals.

A diagonal is a lag at which words repeat. Words are scanned from left to right. For each active lag, a word equal to
the one at that lag extends the match, and a mismatch ends it. A match that is long enough is emitted as a run as soon
as it ends.

Starting a diagonal for every earlier occurrence of every word would take quadratic time. However, a run needs a match
at least as long as its lag, so a diagonal is only activated once the preceding words have matched for more than half
the lag. This leaves a linear number of diagonals without missing any run. Two long runs of the same words would still
keep most of them active at once, so long lags check the rest of their first period with a single n-gram comparison.
"""

import re
from collections.abc import Iterator
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundnav.llm.arrays import (
    WHITESPACE,
    group_offsets,
    owners,
    expand_ranges,
    split_words,
    build_struct_lists,
    decode_utf8,
)
from fundnav.llm.frames import with_batch_results

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)

# Each scan step processes up to _STEP_WORDS words, or fewer if the lags-by-words matrix would exceed _STEP_CELLS.
_STEP_WORDS, _STEP_CELLS = 256, 1 << 18

# Appended after the last word. Through index -1, it also acts as the predecessor of the first word.
_SENTINEL_WORD_ID = -1

_SPACED_WORD_PATTERN = re.compile(r"\s*\S*", re.ASCII)


def _find_repeated_phrases(
    word_ids: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, positions of repeated n-grams, n-gram id at every position) for n = 1, 2, 4, ...

    The positions are sorted by n-gram id first, and all other positions have id 0. Uses prefix doubling: an n-gram can
    only repeat if both of its halves do.
    """
    ngram_size = 1
    positions = np.arange(len(word_ids))
    ngram_keys = word_ids
    while len(positions):
        order = np.argsort(ngram_keys, kind="stable")
        group_bounds = group_offsets(ngram_keys[order])
        ngram_ids = owners(group_bounds).astype(np.int64)
        is_repeated = np.diff(group_bounds)[ngram_ids] > 1
        ngram_ids = ngram_ids[is_repeated] + 1
        positions = positions[order[is_repeated]]
        ngram_id_at = np.zeros(len(word_ids), np.int64)
        ngram_id_at[positions] = ngram_ids
        yield ngram_size, positions, ngram_id_at
        positions = np.sort(positions[ngram_id_at[positions + ngram_size] > 0])
        ngram_size, ngram_keys = (
            2 * ngram_size,
            ngram_id_at[positions] << 32 | ngram_id_at[positions + ngram_size],
        )


def _find_occurrence_pairs(
    keys: np.ndarray, preceding_word_ids: np.ndarray, lags: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return (earlier, later) index pairs of the same n-gram with a distance in ``lags`` and different preceding words.

    Occurrences with the same preceding word are skipped as a block, so the cost of a run is linear in its length.
    """
    low = np.searchsorted(keys, keys - lags[-1])
    high = np.searchsorted(keys, keys - lags[0], "right")
    block_bounds = group_offsets(preceding_word_ids)
    later = np.flatnonzero(high > low)
    first_block, last_block = owners(block_bounds)[[low[later], high[later] - 1]]
    later = np.repeat(later, last_block - first_block + 1)
    blocks = expand_ranges(first_block, last_block - first_block + 1)
    is_left_maximal = (
        preceding_word_ids[block_bounds[blocks]] != preceding_word_ids[later]
    )
    later = later[is_left_maximal]
    blocks = blocks[is_left_maximal]
    low = np.maximum(block_bounds[blocks], low[later])
    high = np.minimum(block_bounds[blocks + 1], high[later])
    return expand_ranges(low, high - low), np.repeat(later, high - low)


def _find_diagonal_starts(
    word_ids: np.ndarray, min_match_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (position, lags, initial match lengths) for each position where diagonals become active, left to right."""
    diagonals = [np.empty((3, 0), np.int64)]
    for ngram_size, positions, ngram_id_at in _find_repeated_phrases(word_ids):
        if 2 * ngram_size > min_match_length:
            lags = range(
                ngram_size if ngram_size > min_match_length else 1, 2 * ngram_size
            )
            earlier, later = _find_occurrence_pairs(
                ngram_id_at[positions] << 32 | positions, word_ids[positions - 1], lags
            )
            # A lag that spans several equal gaps is a multiple of a period and would only produce a duplicate run.
            gap_group_ids = owners(group_offsets(np.diff(positions)))
            is_primitive = (later == earlier + 1) | (
                gap_group_ids[earlier] != gap_group_ids[later - 1]
            )
            earlier = positions[earlier[is_primitive]]
            later = positions[later[is_primitive]]
            lookahead = np.maximum(later - earlier - ngram_size, 0) * (
                ngram_size > _STEP_WORDS
            )
            still_matches = (
                ngram_id_at[earlier + lookahead] == ngram_id_at[later + lookahead]
            ) & (ngram_id_at[later + lookahead] > 0)
            diagonals.append(
                np.stack(
                    [
                        later + ngram_size + lookahead,
                        later - earlier,
                        ngram_size + lookahead,
                    ]
                )[:, still_matches]
            )
    diagonals = np.concatenate(diagonals, axis=1)
    positions, lags, match_lengths = diagonals[:, np.argsort(diagonals[0])]
    for start, stop in pairwise(group_offsets(positions)):
        yield positions[start], lags[start:stop], match_lengths[start:stop]


def _scan_runs(word_ids: np.ndarray, min_words: int) -> Iterator[tuple[int, int, int]]:
    """Yield (start, period, length) for each run as soon as the scan reaches the word after it."""
    empty = np.empty(0, np.int64)
    position, lags, match_lengths = 0, empty, empty
    for next_position, new_lags, new_match_lengths in chain(
        _find_diagonal_starts(word_ids, (min_words + 1) // 2),
        [(len(word_ids), empty, empty)],
    ):
        while len(lags) and position < next_position:
            step_positions = np.arange(
                position,
                min(
                    next_position,
                    position + min(_STEP_WORDS, _STEP_CELLS // len(lags) + 1),
                ),
            )
            is_match = (
                word_ids[step_positions] == word_ids[step_positions - lags[:, None]]
            )
            still_matches = is_match.all(axis=1)
            starts = position - match_lengths - lags
            match_lengths = match_lengths + np.where(
                still_matches, len(step_positions), is_match.argmin(axis=1)
            )
            is_run = (
                ~still_matches
                & (match_lengths >= lags)
                & (match_lengths + lags >= min_words)
            )
            yield from zip(starts[is_run], lags[is_run], (match_lengths + lags)[is_run])
            position = position + len(step_positions)
            lags = lags[still_matches]
            match_lengths = match_lengths[still_matches]
        position = next_position
        lags = np.append(lags, new_lags)
        match_lengths = np.append(match_lengths, new_match_lengths)


def _remove_word_ranges(text: str, starts: np.ndarray, stops: np.ndarray) -> str:
    """Remove the words in the given ranges, along with each word's leading whitespace. Ranges may overlap."""
    spaced_words = _SPACED_WORD_PATTERN.findall(text)
    start_counts, stop_counts = (
        np.bincount(positions, minlength=len(spaced_words))
        for positions in (starts, stops)
    )
    return "".join(
        compress(spaced_words, (np.cumsum(start_counts - stop_counts) == 0).tolist())
    )


def compute_periodic_runs(texts: pa.Array, min_words: int) -> list[pa.Array]:
    """Return the runs and collapsed form of each text. Word ids are scoped per text, so one scan covers the batch."""
    texts = decode_utf8(texts)
    vocab_ids, word_offsets, _ = split_words(texts, WHITESPACE, keep_case=True)
    word_ids = np.append(
        owners(word_offsets).astype(np.int64) << 32 | vocab_ids, _SENTINEL_WORD_ID
    )
    starts, periods, lengths = (
        np.array(sorted(_scan_runs(word_ids, min_words)), np.int64).reshape(-1, 3).T
    )
    run_offsets = np.searchsorted(starts, word_offsets)
    starts = starts - word_offsets[owners(run_offsets)]
    has_runs = np.diff(run_offsets) > 0
    repeat_ranges = np.stack([starts + periods, starts + lengths])
    rows_with_runs = np.flatnonzero(has_runs)
    collapsed_texts = [
        _remove_word_ranges(
            texts[row].as_py(),
            *repeat_ranges[:, run_offsets[row] : run_offsets[row + 1]]
        )
        for row in rows_with_runs
    ]
    return [
        build_struct_lists(run_offsets, start=starts, length=lengths, period=periods),
        pc.replace_with_mask(
            texts, pa.array(has_runs), pa.array(collapsed_texts, texts.type)
        ),
    ]


def find_periodic_runs(
    docs: DataFrame, min_words: int = 12, text_column: str = "text"
) -> DataFrame:
    """Add ``runs``, sorted by start and period, and ``collapsed``, the text with each run reduced to its first period.

    Words are split on ASCII whitespace and compared exactly. A run spans ``length`` words from word index ``start``,
    and ``period`` is the shortest lag at which they repeat. Runs are maximal, cover at least two periods and
    ``min_words`` words, and may overlap or nest. Apart from the removed words, the text's formatting is preserved.

    Null text is treated as empty and has no runs. Long texts are not truncated, and memory use is linear in their
    length. Rows are processed independently, including duplicates, and empty input returns no rows. No shuffle is
    required.
    """
    return with_batch_results(
        docs,
        text_column,
        lambda texts: compute_periodic_runs(texts, min_words),
        _RESULT_SCHEMA,
    )

"""Brute-force reference implementation of periodic run detection that checks every period."""

import hashlib
import re

import numpy as np


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_find_runs(
    words: list[str], min_words: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run, sorted by start and then by period."""
    word_to_id = {word: index for index, word in enumerate(words)}
    ids = np.array([word_to_id[word] for word in words])
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        for start, stop in boundaries.reshape(-1, 2).tolist():
            if stop - start + period >= max(min_words, 2 * period):
                period_by_span.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_run_words(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]


def reference_report(doc_id: int, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    runs = reference_find_runs(words)
    longest_run = max(runs, key=lambda run: run[1], default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = [
        hashlib.sha256(value.encode()).hexdigest()
        for value in (serialized_runs, " ".join(collapse_run_words(words, runs)))
    ]
    return doc_id, len(runs), *longest_run_stats, *digests

"""Detect license notices using a positional inverted index of their rare terms.

The first pass computes the corpus-wide document frequency of every template term. The terms with the highest inverse
document frequency (IDF) in each key phrase are indexed with their positions. The second pass looks up those terms in
each document, intersects their postings by relative position, and verifies the resulting candidate phrases.
Every key phrase is required and has its own indexed terms, so the index introduces no false negatives.

Only the counts are shuffled, and the index size depends on the templates rather than the corpus.
"""

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundnav.llm.arrays import owners, split_words
from fundnav.llm.frames import named, with_batch_results
from fundnav.llm.license_templates import TEMPLATES, LicenseTemplate

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_RARE_WORDS_PER_PHRASE = 2
_OOV_TERM_ID = -1
_RESULT_SCHEMA = "n_words long, matches array<struct<word: long, template: string, label: string, score: double>>"

Phrase = tuple[int, ...]


def _encode_terms(texts: pa.Array, lexicon: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return each word's term ID in the license lexicon, plus the per-text offsets."""
    words = split_words(texts, _SEPARATORS)
    return (
        pc.index_in(words.vocabulary, lexicon)
        .fill_null(_OOV_TERM_ID)
        .to_numpy()[words.ids],
        words.offsets,
    )


class _IndexEntry(NamedTuple):
    template: LicenseTemplate
    terms: list[int]
    key_phrases: list[tuple[int, Phrase]]


def _build_index_entry(template: LicenseTemplate, lexicon: pa.Array) -> _IndexEntry:
    terms, offsets = (
        values.tolist()
        for values in _encode_terms(pa.array(re.split("[{}]", template.text)), lexicon)
    )
    key_phrases = [
        (start, tuple(terms[start:stop]))
        for start, stop in list(pairwise(offsets))[1::2]
        if start < stop
    ]
    if not key_phrases:
        raise ValueError(f"The template {template.name!r} has no key phrase.")
    return _IndexEntry(template, terms, key_phrases)


class _TemplateIndex:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        lexicon: pa.Array,
        idf: list,
        min_score: float,
        slack: int,
    ):
        self._lexicon = lexicon
        self._idf = idf
        self._min_score = min_score
        self._slack = slack
        self._entries = [
            _build_index_entry(template, lexicon) for template in templates
        ]
        self._postings: dict[int, list[tuple[Phrase, int]]] = defaultdict(list)
        for phrase in {
            phrase for entry in self._entries for _, phrase in entry.key_phrases
        }:
            terms_by_idf = sorted(
                enumerate(phrase), key=lambda posting: -idf[posting[1]]
            )
            for position, term in terms_by_idf[:_RARE_WORDS_PER_PHRASE]:
                self._postings[term].append((phrase, position))

    def scan(self, texts: pa.Array) -> list:
        terms, offsets = _encode_terms(texts, self._lexicon)
        is_rare = np.isin(terms, list(self._postings))
        docs = (
            (terms[start:stop], np.flatnonzero(is_rare[start:stop]))
            for start, stop in pairwise(offsets)
        )
        return [
            np.diff(offsets),
            [
                sorted(self._matches(doc, self._find_phrases(doc, rare_positions)))
                for doc, rare_positions in docs
            ],
        ]

    def _find_phrases(
        self, doc_terms: np.ndarray, rare_positions: np.ndarray
    ) -> dict[Phrase, list[int]]:
        """Return the start positions of each key phrase in a document, in ascending order."""
        hit_counts = Counter(
            (doc_position - phrase_position, phrase)
            for doc_position, term in zip(
                rare_positions.tolist(), doc_terms[rare_positions].tolist()
            )
            for phrase, phrase_position in self._postings[term]
        )
        starts = defaultdict(list)
        for (start, phrase), count in sorted(hit_counts.items()):
            is_candidate = start >= 0 and count == min(
                len(phrase), _RARE_WORDS_PER_PHRASE
            )
            if (
                is_candidate
                and tuple(doc_terms[start : start + len(phrase)].tolist()) == phrase
            ):
                starts[phrase].append(start)
        return starts

    def _matches(
        self, doc_terms: np.ndarray, starts: dict[Phrase, list[int]]
    ) -> Iterator[tuple]:
        for template, terms, ((first_position, first_phrase), *other_phrases) in (
            self._entries if starts else ()
        ):
            for start in starts[first_phrase]:
                template_start = start - first_position
                if all(
                    self._is_near(starts[phrase], template_start + position)
                    for position, phrase in other_phrases
                ):
                    window = doc_terms[
                        max(template_start - self._slack, 0) : template_start
                        + len(terms)
                        + self._slack
                    ]
                    score = self._weight(
                        set(terms) & set(window.tolist())
                    ) / self._weight(set(terms))
                    if score >= self._min_score:
                        yield start, template.name, template.label, score

    def _is_near(self, starts: list[int], expected: int) -> bool:
        return bisect_left(starts, expected - self._slack) < bisect_left(
            starts, expected + self._slack + 1
        )

    def _weight(self, terms: set[int]) -> float:
        return math.fsum(self._idf[term] for term in terms)


def _inverse_document_frequencies(texts: DataFrame, lexicon: pa.Array) -> list[float]:
    def get_distinct_terms(batch: pa.Array) -> list:
        terms, offsets = _encode_terms(batch, lexicon)
        in_lexicon = terms != _OOV_TERM_ID
        pairs = np.unique(
            owners(offsets)[in_lexicon].astype(np.int64) * len(lexicon)
            + terms[in_lexicon]
        )
        text_ids, term_ids = np.divmod(pairs, len(lexicon))
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(text_ids, np.arange(len(offsets))), term_ids
            )
        ]

    doc_terms_df = with_batch_results(
        texts.toDF("text"), "text", get_distinct_terms, "terms array<long>"
    )
    # Append the OOV term once per document so that its count equals the corpus size.
    terms_df = doc_terms_df.select(
        F.explode(F.array_append("terms", _OOV_TERM_ID)).alias("term")
    )
    doc_freqs = Counter(dict(terms_df.groupBy("term").count().collect()))
    return [
        math.log((doc_freqs[_OOV_TERM_ID] + 1) / (doc_freqs[term] + 0.5))
        for term in range(len(lexicon))
    ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text_column: str = "text",
    min_score: float = 0.6,
    slack: int = 8,
) -> DataFrame:
    """Add ``n_words`` and ``matches``, an array of (word, template, label, score) structs ordered by position.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. A template matches when all
    its key phrases occur within ``slack`` words of their expected positions. ``word`` is the zero-based start of the
    first key phrase. ``score`` is the IDF-weighted fraction of template terms found in the surrounding window, and
    must be at least ``min_score``.

    Null or empty texts have no words and no matches. Texts are scanned in full regardless of length. Each row is
    scanned independently, including duplicates, and empty input returns an empty DataFrame.
    """
    lexicon = split_words(
        pa.array([template.text for template in templates]), _SEPARATORS
    ).vocabulary
    idf = _inverse_document_frequencies(docs.select(named(text_column)), lexicon)
    return with_batch_results(
        docs,
        text_column,
        _TemplateIndex(templates, lexicon, idf, min_score, slack).scan,
        _RESULT_SCHEMA,
    )

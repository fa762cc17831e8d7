"""Word-level language identification with a linear-chain CRF, aggregated into one prediction per document.

Word features are prefixes, suffixes, character n-grams and the word's index in a lexicon of frequent words.
The model is trained on a bounded sample of labeled passages, concatenated in random order so that it learns the
transitions within and between languages. Inference runs forward-backward over each full text and needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundnav.llm.arrays import (
    WordBatch,
    group_offsets,
    lengths_to_offsets,
    owners,
    split_words,
    build_struct_lists,
    to_bytes,
    decode_utf8,
)
from fundnav.llm.crf import SequenceBatch, Crf, fit_crf
from fundnav.llm.frames import literal_map, named, with_batch_results

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_HASH_BITS = 18
_LEXICON_WORDS_PER_LANGUAGE = 200

# Passages are at most 200 characters long and end on a word boundary where possible.
_PASSAGE_PATTERN = r"(?s).{1,160}\S{0,40}"
_PASSAGES_PER_SEQUENCE = 4

# Task memory scales with words x languages, so the batch size shrinks as the number of languages grows.
_BATCH_BYTES_TIMES_LANGUAGES = 8 << 20

_RESULT_SCHEMA = "lang_pred string, score double, lang_runs array<struct<lang: string, first_word: long, n_words: long>>"


def _words(texts: pa.Array) -> WordBatch:
    """Tokenize into lowercase runs of ASCII letters and non-ASCII characters, dropping tokens with no letter."""
    ids, offsets, vocabulary = split_words(texts, _SEPARATORS)
    vocabulary = pc.utf8_lower(decode_utf8(vocabulary))
    has_letter = pc.match_substring_regex(vocabulary, LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )[ids]
    return WordBatch(
        ids[has_letter], lengths_to_offsets(has_letter)[offsets], vocabulary
    )


def _spelling_features(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word IDs, feature hashes) array pairs for the prefixes, suffixes and n-grams of each length."""
    code_points = np.frombuffer(
        to_bytes(vocabulary)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(vocabulary).to_numpy()
    offsets = lengths_to_offsets(lengths)
    multiplier = np.uint32(0x9E3779B1)
    word_ids = owners(offsets)
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint32)
    for size in range(1, _LONGEST_AFFIX + 1):
        ngram_hashes = (
            ngram_hashes[:-1] ^ ngram_hashes[:-1] >> 15 ^ code_points[size - 1 :]
        ) * multiplier
        eligible_ids = np.flatnonzero(lengths >= size)
        starts_by_type = [offsets[eligible_ids], offsets[eligible_ids + 1] - size]
        if size <= _LONGEST_GRAM:
            starts_by_type.append(
                np.flatnonzero(word_ids[: len(ngram_hashes)] == word_ids[size - 1 :])
            )
        for feature_type, starts in enumerate(starts_by_type):
            yield word_ids[starts], (
                ngram_hashes[starts] + np.uint32(feature_type)
            ) * multiplier >> 32 - _HASH_BITS


def _word_features(vocabulary: pa.Array, lexicon: pa.Array) -> list[np.ndarray]:
    """Return parallel arrays of word IDs and feature IDs, with one element per (word, feature) pair."""
    lexicon_ids = pc.index_in(vocabulary, lexicon).fill_null(len(lexicon)).to_numpy()
    pairs = [
        (np.arange(len(lexicon_ids)), lexicon_ids + (1 << _HASH_BITS)),
        *_spelling_features(vocabulary),
    ]
    return [np.concatenate(parts, dtype=np.int64) for parts in zip(*pairs)]


class LanguageModel(NamedTuple):
    """A fitted language ID model. ``columns`` maps features seen in training to weight columns, and the rest to 0."""

    languages: list[str]
    lexicon: pa.Array
    columns: np.ndarray | None = None
    crf: Crf | None = None

    def chains(self, words: WordBatch) -> SequenceBatch:
        word_ids, feature_ids = _word_features(words.vocabulary, self.lexicon)
        return SequenceBatch(
            words.ids, words.offsets, word_ids, self.columns[feature_ids]
        )

    def label(self, texts: pa.Array) -> list:
        words = _words(texts)
        if not self.languages or not len(words.ids):
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [[]] * len(texts),
            ]
        marginals, _ = self.crf.forward_backward(self.chains(words))
        text_ids = owners(words.offsets)
        lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        expected_chars = np.array(
            [np.bincount(text_ids, probs * lengths, len(texts)) for probs in marginals]
        )
        lang_names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=0)
        run_offsets = group_offsets(text_ids, labels)
        run_starts = run_offsets[:-1]
        return [
            lang_names.take(
                np.where(
                    np.diff(words.offsets) > 0,
                    expected_chars.argmax(axis=0),
                    len(self.languages),
                )
            ),
            np.round(
                expected_chars.max(axis=0) / np.maximum(expected_chars.sum(axis=0), 1),
                6,
            ),
            build_struct_lists(
                np.searchsorted(run_starts, words.offsets),
                lang=lang_names.take(labels[run_starts]),
                first_word=run_starts - words.offsets[text_ids[run_starts]],
                n_words=np.diff(run_offsets),
            ),
        ]


def _sample_passages(examples: DataFrame, sample_size: int) -> list[tuple[str, str]]:
    """Return a sample of distinct (passage, lang) pairs in pseudorandom order, stratified by language.

    Each language gets the same passage quota, drawn from roughly that many documents.
    """
    doc_counts = dict(
        examples.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(sample_size)
        .collect()
    )
    if not doc_counts:
        return []
    lang_quota = sample_size // len(doc_counts)
    hash_bucket = F.pmod(
        F.xxhash64("id", "text"), literal_map(doc_counts)[F.col("lang")]
    )
    passage_col = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0))
    passages_df = examples.filter(hash_bucket < lang_quota).select(
        passage_col.alias("passage"), "lang"
    )
    hashed_df = (
        passages_df.filter(F.col("passage").rlike(LETTER_PATTERN))
        .distinct()
        .withColumn("order", F.xxhash64("passage"))
    )
    row_num = F.row_number().over(
        Window.partitionBy("lang").orderBy("order", "passage")
    )
    sampled_df = hashed_df.withColumn("place", row_num).filter(
        F.col("place") <= lang_quota
    )
    return [
        (passage, lang)
        for _, passage, lang in sorted(
            sampled_df.select("order", "passage", "lang").collect()
        )
    ]


def fit_language_model(
    labeled_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    sample_passages: int = 2_000,
) -> LanguageModel:
    """Fit the model on at most ``sample_passages`` passages of up to 200 characters, split evenly across languages.

    Documents are sampled by a hash of ID and text, and passages can come from any position in them. Rows with a null
    label or no letters are ignored. Any number of languages is supported. If it exceeds ``sample_passages``, the
    languages with the most documents get one passage each. Empty input produces a model with no languages.
    """
    examples = labeled_df.select(
        named(id_column), named(text_column), named(lang_column)
    ).toDF("id", "text", "lang")
    examples = examples.filter(
        F.isnotnull("lang") & F.col("text").rlike(LETTER_PATTERN)
    )
    sample = _sample_passages(examples, sample_passages)
    words = _words(pa.array([passage for passage, _ in sample], pa.string()))
    if not len(words.ids):
        return LanguageModel([], words.vocabulary)
    languages = sorted({lang for _, lang in sample})
    labels = np.array([languages.index(lang) for _, lang in sample])[
        owners(words.offsets)
    ]
    ids_by_frequency = np.argsort(-np.bincount(words.ids), kind="stable")
    lexicon = words.vocabulary.take(
        ids_by_frequency[: _LEXICON_WORDS_PER_LANGUAGE * len(languages)]
    ).unique()
    sequences = words._replace(
        offsets=np.append(words.offsets[:-1:_PASSAGES_PER_SEQUENCE], len(words.ids))
    )
    seen_features = np.unique(_word_features(words.vocabulary, lexicon)[1])
    columns = np.zeros(2**_HASH_BITS + len(lexicon) + 1, int)
    columns[seen_features] = np.arange(len(seen_features)) + 1
    model = LanguageModel(languages, lexicon, columns)
    return model._replace(
        crf=fit_crf(
            model.chains(sequences), labels, (len(languages), len(seen_features) + 1)
        )
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_runs`` columns, using each row's full text as the only input.

    ``lang_pred`` is the language with the largest expected fraction of word characters, with ties broken by name,
    and ``score`` is that fraction. ``lang_runs`` lists the runs of consecutive words with the same label.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model had no training data.
    Each text is a single CRF sequence however long it is, so memory scales with words x languages. Rows are processed
    independently, including duplicates, and empty input returns an empty DataFrame.
    """
    batch_bytes = _BATCH_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4)
    return with_batch_results(
        docs, text_column, model.label, _RESULT_SCHEMA, batch_bytes
    )

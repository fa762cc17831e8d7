"""Preprocess raw documents into token ids: language filtering, exact and near deduplication, source mixing, tokenization.

Each stage consumes the full output of the previous one. All but the last return only the ``documents`` columns, so any
other input column is dropped, regardless of its name. Texts are never truncated on read. Empty input yields empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.llm.bpe import round_trip
from fundnav.llm.exact_dedup import mark_exact_copies
from fundnav.llm.frames import read_corpus_table, text_or_empty
from fundnav.llm.jobs import SOURCE_WEIGHTS, load_vocabulary
from fundnav.llm.language_id import (
    LETTER_PATTERN,
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from fundnav.llm.mixing import plan_mix, apply_mix_plan
from fundnav.llm.near_dedup import remove_near_duplicates
from fundnav.session import materialize_result

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Minimum share of the top language. Low enough that a text mixing two languages still passes.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no letters or no dominant language, using a model trained on the input's labels.

    Null and empty texts are dropped. Accepted rows pass through unchanged, including duplicates and rows with no id
    or label. If the input has no labels to train on, every document that contains a letter is kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER_PATTERN))
    predictions = identify_languages(docs, model)
    accepted = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return accepted.select(DOCUMENT_COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences.

    Keeps the longest text, breaking ties by smallest id (nulls last). Identical rows collapse to one, as do all rows
    with null or empty text.
    """
    return (
        mark_exact_copies(docs.select(DOCUMENT_COLUMNS))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest id in each cluster linked by 80% five-word shingle similarity.

    Texts that are null or have no words are not clustered and are kept. A null id is kept only if its cluster has no
    other id. Rows that share an id count as one document, so the previous stage must remove duplicate rows.
    """
    return remove_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample or truncate documents until each source has its target share of the words.

    Upsampled copies keep their id. Texts that are null or have no words are dropped. A null source is treated as a
    separate source. Duplicate rows and rows without an id count like any other row.
    """
    mixed = apply_mix_plan(plan_mix(docs.select(DOCUMENT_COLUMNS), SOURCE_WEIGHTS))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether they decode back to the original text.

    Returns one row per input row, including duplicates. Null or empty text yields no token ids, and nulls in other
    columns are preserved.
    """
    return round_trip(docs.select(DOCUMENT_COLUMNS), load_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty("text")).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs

"""Jobs that run each corpus operator on a data directory and return columns that are easy to compare across runs."""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.llm.bpe import Vocabulary, encode, round_trip
from fundnav.llm.embedding_dedup import mark_near_vectors
from fundnav.llm.exact_dedup import mark_exact_copies, without_white_space
from fundnav.llm.frames import (
    NON_WHITESPACE_PATTERN,
    read_corpus_table,
    text_or_empty,
    with_batch_results,
)
from fundnav.llm.html_extraction import (
    load_bundled_examples,
    extract_main_text,
    fit_block_classifier,
)
from fundnav.llm.language_id import fit_language_model, identify_languages
from fundnav.llm.license_templates import MENTION_TEMPLATES
from fundnav.llm.licenses import scan_licenses
from fundnav.llm.mixing import plan_mix
from fundnav.llm.near_dedup import mark_near_copies
from fundnav.llm.packing import assign_sequences, split_into_pieces
from fundnav.llm.periodic_runs import find_periodic_runs
from fundnav.llm.pii import pseudonymize
from fundnav.llm.substring_dedup import remove_repeated_passages
from fundnav.llm.whitening import fit_whitening, identity_error, is_finite, whiten
from fundnav.llm.word_bpe import WordVocabulary
from fundnav.session import run_concurrently

# Sampling weights, assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)

# Spark redacts the value of any config key that contains "secret".
SECRET_CONFIG_KEY = "spark.fundnav.pseudonym.secret"


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the tokenizer at ``path``, defaulting to the 50k byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return Vocabulary(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def load_word_vocabulary(path: str | None = None) -> WordVocabulary:
    """Load the tokenizer at ``path``, defaulting to the 49k word-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return WordVocabulary(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *more
    )


def _count(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and report removal statistics per document."""
    deduped_df = remove_repeated_passages(_read_documents(spark, data_dir), length=50)
    removed_bytes = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return deduped_df.select(
        "doc_id",
        (F.octet_length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        _count("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and map each document to the one retained from its group."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(without_white_space(text_or_empty("text")), 256)
    )
    return mark_exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report SHA-256 digests of its token IDs and decoded text."""
    return round_trip(
        _read_documents(spark, data_dir), load_vocabulary(tokenizer_path)
    ).select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and top score. The base columns cover only ``MENTION_TEMPLATES``."""
    mentions = F.filter(
        "matches",
        lambda match: match.template.isin(
            [template.name for template in MENTION_TEMPLATES]
        ),
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count(mentions).alias("n_base"),
        F.array_min(mentions.word).alias("first_word"),
        F.array_max(mentions.word).alias("last_word"),
        _join_sorted_distinct(mentions.label).alias("base_labels"),
        _join_sorted_distinct(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return mark_near_copies(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mixture the size of the corpus, with at most three epochs per source."""
    plan = plan_mix(
        _read_documents(spark, data_dir, "source"),
        SOURCE_WEIGHTS,
        share=1.0,
        max_epochs=3,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes a 20% holdout set and rows with a null ID."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(
        pages, fit_block_classifier(load_bundled_examples(spark))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    return mark_near_vectors(vectors, 0.98).select(
        "vec_id", "n_links", F.col("component_id").cast("long"), "kept"
    )


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, fallback_key: str | None = None
) -> DataFrame:
    """Pseudonymize the PII in each document, using the secret configured under ``SECRET_CONFIG_KEY``.

    Raises ``ValueError`` if neither that config value nor ``fallback_key`` is set.
    """
    if not (key := spark.conf.get(SECRET_CONFIG_KEY, None) or fallback_key):
        raise ValueError(f"Set {SECRET_CONFIG_KEY} to the key for the pseudonyms.")
    return pseudonymize(_read_documents(spark, data_dir), key).select(
        "doc_id",
        F.col("pseudonymized").alias("text"),
        _count("findings").alias("n_replaced"),
        _join_sorted_distinct(F.col("findings.kind")).alias("kinds"),
    )


def whitened_vectors(
    spark: SparkSession, data_dir: str, components: int | None = None
) -> DataFrame:
    """Fit PCA whitening on all embeddings and project each one onto the top principal components."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return whiten(vectors, fit_whitening(vectors, components)).drop("embedding")


def _scaled_squared_deviation(vectors: DataFrame, n_vectors: int) -> Column:
    """Return an integer vector's squared distance from the mean times ``n_vectors ** 2``, or null on long overflow."""
    elements_df = vectors.select(F.posexplode("embedding"))
    dim_sums = [
        total
        for _, total in sorted(
            elements_df.groupBy("pos").agg(F.try_sum("col")).collect()
        )
    ]
    scaled = F.transform(
        "embedding", lambda x: F.try_multiply(x.cast("long"), F.lit(n_vectors))
    )
    diffs = F.zip_with(scaled, F.lit(dim_sums).cast("array<long>"), F.try_subtract)
    return F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def build_whitening_report(vectors: DataFrame, components: int) -> DataFrame:
    """Whiten quantized embeddings and report each component's value, explained variance ratio and the overall error."""
    model = fit_whitening(vectors, components)
    valid_df = vectors.filter(
        is_finite("embedding") & (F.size("embedding") == len(model.mean))
    )
    deviation, error = run_concurrently(
        vectors.sparkSession,
        lambda: _scaled_squared_deviation(valid_df, model.count),
        lambda: identity_error(whiten(vectors, model), model),
    )
    whitened = whiten(vectors.withColumn("deviation", deviation), model)
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(error).alias("identity_error"),
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, longest run, and digests of all runs and of the collapsed text."""
    sort_keys = F.transform(
        "runs",
        lambda run: F.struct(
            -run["length"], run["start"], run["period"], run.alias("run")
        ),
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed_words = F.regexp_extract_all(
        "collapsed", F.lit(f"{NON_WHITESPACE_PATTERN}+"), 0
    )
    runs_df = find_periodic_runs(
        docs.select("doc_id", F.col("text").alias("collapsed")), text_column="collapsed"
    )
    return runs_df.withColumn("longest", F.array_min(sort_keys)["run"]).select(
        "doc_id",
        _count("runs").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.array_join(collapsed_words, " "), 256).alias("collapsed_sha256"),
    )


def looping_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periodic runs (consecutively repeated text) of at least 12 words in each document."""
    return build_periodic_run_report(_read_documents(spark, data_dir))


def _checksums(id_lists: pa.Array) -> list[list[int]]:
    ids = id_lists.values.to_numpy().astype("<i4", copy=False)
    return [
        [
            zlib.crc32(ids[start:stop])
            for start, stop in pairwise(id_lists.offsets.to_pylist())
        ]
    ]


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 4096,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences with best-fit bin packing and report each piece's assignment."""
    docs = _read_documents(spark, data_dir).withColumnRenamed("text", "token_ids")
    tokenized = encode(
        docs, load_word_vocabulary(tokenizer_path), text_column="token_ids"
    )
    pieces = split_into_pieces(tokenized, capacity, end_id).withColumnRenamed(
        "token_ids", "ids_crc32"
    )
    return assign_sequences(
        with_batch_results(pieces, "ids_crc32", _checksums, "ids_crc32 long"), capacity
    )

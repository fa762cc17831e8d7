"""Contract tests for all operators: empty input, all-null rows, duplicate rows and column name collisions."""

import re
import runpy
from functools import cache

import pytest
from pyspark.sql import functions as F

from fundnav.llm.bpe import decode, encode
from fundnav.llm.embedding_dedup import mark_near_vectors
from fundnav.llm.exact_dedup import mark_exact_copies
from fundnav.llm.html_extraction import (
    load_bundled_examples,
    extract_main_text,
    fit_block_classifier,
)
from fundnav.llm.jobs import load_vocabulary, load_word_vocabulary
from fundnav.llm.language_id import fit_language_model, identify_languages
from fundnav.llm.licenses import scan_licenses
from fundnav.llm.mixing import plan_mix
from fundnav.llm.near_dedup import mark_near_copies
from fundnav.llm.packing import assign_sequences, split_into_pieces
from fundnav.llm.periodic_runs import find_periodic_runs
from fundnav.llm.pii import pseudonymize
from fundnav.llm.substring_dedup import remove_repeated_passages
from fundnav.llm.whitening import fit_whitening, whiten
from tests.llm.corpus import get_physical_plan

INPUT_SCHEMA = "doc_id int, text string, lang string, source string, html string"
INPUT_SCHEMA += ", vec_id int, embedding array<float>, label int"
SAMPLE_ROW = (1, "some words " * 9, "aa", "web", "<p>some words", 1, [1.0, 2.0], 3)
INTERNAL_COLUMN_NAMES = "row id ID2 doc hash node cell key range content values blocks weight _found _lookup_hash a.b".split()
INTERNAL_COLUMN_NAMES += [
    "ids",
    "vector",
    "row_id",
    "turn",
    "place",
    "_chunk",
    "marked",
]


def round_trip(rows):
    vocabulary = load_vocabulary()
    return decode(encode(rows, vocabulary), vocabulary)


@cache
def block_classifier(spark):
    return fit_block_classifier(load_bundled_examples(spark))


def packed(rows):
    return assign_sequences(
        split_into_pieces(encode(rows, load_word_vocabulary()), 64, end_id=1), 64
    )


# Maps each name to (operator, columns it adds).
OPERATORS = {
    "substrings": (remove_repeated_passages, ["kept_bytes", "removed_spans"]),
    "exact": (mark_exact_copies, ["keep_id", "group_size", "kept"]),
    "bpe": (round_trip, ["token_ids", "decoded"]),
    "licenses": (scan_licenses, ["n_words", "matches"]),
    "near": (mark_near_copies, ["n_shingles", "component_id", "kept"]),
    "mix": (
        lambda rows: plan_mix(rows, [1]),
        ["size", "source_size", "target", "taken"],
    ),
    "language": (
        lambda rows: identify_languages(rows, fit_language_model(rows)),
        ["lang_pred", "score", "lang_runs"],
    ),
    "html": (
        lambda rows: extract_main_text(rows, block_classifier(rows.sparkSession)),
        ["text"],
    ),
    "vectors": (mark_near_vectors, ["n_links", "component_id", "kept"]),
    "pii": (
        lambda rows: pseudonymize(rows, "made-up key"),
        ["pseudonymized", "findings"],
    ),
    "whitening": (lambda rows: whiten(rows, fit_whitening(rows)), ["whitened"]),
    "runs": (find_periodic_runs, ["runs", "collapsed"]),
    "packing": (
        packed,
        ["piece", "start", "length", "token_ids", "sequence_id", "offset"],
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, added_columns = OPERATORS[name]
    result = operator(spark.createDataFrame([], INPUT_SCHEMA).coalesce(1))
    assert (
        result.columns[-len(added_columns) :] == added_columns
        and result.collect() == []
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_passthrough_columns(spark, name):
    operator, added_columns = OPERATORS[name]
    rows = spark.createDataFrame(
        [SAMPLE_ROW, SAMPLE_ROW, (None,) * len(SAMPLE_ROW)], INPUT_SCHEMA
    ).coalesce(1)
    result = operator(
        rows.withColumns(
            {
                column: F.lit("mine")
                for column in [*INTERNAL_COLUMN_NAMES, *map(str.upper, added_columns)]
            }
        )
    )
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    actual = result.collect()
    assert sorted(row.source or "" for row in actual) == ["", "web", "web"]
    assert all(
        row[column] == "mine" for row in actual for column in INTERNAL_COLUMN_NAMES
    )
    assert all(row[column] != "mine" for row in actual for column in added_columns)


@pytest.mark.parametrize("name", ["exact", "mix", "pii"])
def test_native_operators_use_no_python_udfs(spark, small_dir, name):
    result = OPERATORS[name][0](spark.read.parquet(f"{small_dir}/documents.parquet"))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_job_runs_from_cli(spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr(
        "sys.argv", ["fundnav.llm", "license_findings", small_dir, "--show", "1"]
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("fundnav.llm")
    assert "base_labels" in capsys.readouterr().out

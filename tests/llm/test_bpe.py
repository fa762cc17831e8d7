import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundnav.llm.arrays import to_bytes
from fundnav.llm.bpe import Vocabulary, decode, encode
from fundnav.llm.jobs import load_vocabulary, token_round_trip
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_sample_table

TEXT_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ve",
    "m",
    "ll",
    "d",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "\x85",
    "7",
    "½",
    "!",
    "é",
    "S",
]
TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>", "<|end"]) | st.text(max_size=3),
    max_size=25,
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_matches_reference_tokenizer_and_round_trips(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == [encode_token_ids(library, text) for text in texts]
    assert vocabulary.decode(encoded).to_pylist() == texts


@settings(max_examples=200, deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_reference_tokenizer(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_splits_word_at_byte_pairs_absent_from_all_tokens(vocabulary):
    assert vocabulary.certain_cuts(*to_bytes(pa.array(["theqzthe"]))).tolist() == [
        0,
        4,
        5,
        8,
    ]


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 50_001,
        "=" * 999,
        " " * 500,
        random_text(rng, 3_000).replace(" ", ""),
        random_text(rng, 200_000),
    ]
    result = (
        decode(encode(documents(spark, enumerate(texts)), vocabulary), vocabulary)
        .toArrow()
        .sort_by("doc_id")
    )
    assert result["token_ids"].to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]
    assert result["decoded"].to_pylist() == [text or "" for text in texts]


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 64, 10**6],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode(df, vocabulary).collect()] == ["", "", "a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_job_digests_match_reference_tokenizer(spark, small_dir, library):
    expected = []
    for row in read_sample_table(small_dir, "documents"):
        ids = encode_token_ids(library, row["text"])
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert sorted(token_round_trip(spark, small_dir).collect()) == sorted(expected)

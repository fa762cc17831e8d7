import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundnav.llm.best_fit import PackingPlan
from fundnav.llm.bpe import encode
from fundnav.llm.jobs import load_word_vocabulary, packed_pieces
from fundnav.llm.packing import assemble_sequences, assign_sequences, split_into_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_sample_table

TEXT_FRAGMENTS = [
    *"'stdS \n\x1c\x85\xa07½!éİΣß́가",
    "re",
    "LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return load_word_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths from best-fit decreasing, scanning all sequences for each piece."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def compute_sequence_lengths(placements) -> list[int]:
    """Return sorted sequence lengths from (sequence_id, offset, length) tuples. IDs and offsets must be contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(max_examples=300, deadline=None, database=None)
@given(sizes=st.lists(st.integers(0, 1_000), max_size=120), capacity=st.integers(1, 70))
def test_plan_matches_reference_best_fit(sizes, capacity):
    lengths = np.sort([size % capacity + 1 for size in sizes]).astype(int)
    ranks = np.arange(len(lengths)) - np.searchsorted(lengths, lengths)
    sequence_ids, offsets = PackingPlan(Counter(lengths.tolist()), capacity).locate(
        lengths, ranks
    )
    assert compute_sequence_lengths(
        zip(sequence_ids, offsets, lengths)
    ) == reference_best_fit(lengths, capacity)


def test_plan_stays_small_for_trillions_of_pieces():
    plan = PackingPlan({length: 10**12 // length for length in range(1, 4097)}, 4096)
    assert plan._steps.nbytes < 4 << 20


def test_sequence_lengths_are_unaffected_by_partitioning_and_skew(spark):
    rng = random.Random(4)
    lengths = [
        rng.choice([7, rng.randint(1, 64), rng.randint(20, 40)]) for _ in range(1_500)
    ]
    pieces_df = spark.createDataFrame(
        pa.table({"length": [*lengths, 0, None]})
    ).repartition(7)
    placements = (
        assign_sequences(pieces_df, 64)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    assert {row for row in placements if not row.length} == {
        (None, None, 0),
        (None, None, None),
    }
    assert compute_sequence_lengths(
        row for row in placements if row.length
    ) == reference_best_fit(lengths, 64)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="cut longer documents"):
        assign_sequences(spark.range(9).select(F.col("id").alias("length")), 7)


def test_splits_only_documents_exceeding_capacity(spark):
    tokens_df = spark.createDataFrame(
        [(None,), ([5, 6],), ([5, 6, 7],), ([*range(2, 10)],)], "token_ids array<int>"
    )
    assert split_into_pieces(tokens_df, 3, end_id=1).collect() == [
        (0, 0, 1, [1]),
        (0, 0, 3, [5, 6, 1]),
        *[(0, 0, 3, [5, 6, 7]), (1, 3, 1, [1])],
        *[(0, 0, 3, [2, 3, 4]), (1, 3, 3, [5, 6, 7]), (2, 6, 3, [8, 9, 1])],
    ]
    assert split_into_pieces(tokens_df, 3).first() == (0, 0, 0, [])


def test_sequences_contain_all_pieces_of_edge_case_long_and_duplicate_texts(
    spark, vocabulary, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        *["The same text."] * 3,
        "a" * 9_000,
        random_text(random.Random(2), 60_000),
    ]
    pieces_df = split_into_pieces(
        encode(documents(spark, [(None, text) for text in texts]), vocabulary),
        512,
        end_id=1,
    )
    sequences = assemble_sequences(
        assign_sequences(pieces_df.drop("text"), 512)
    ).collect()
    actual_pieces = [
        piece.tolist()
        for row in sequences
        for piece in np.split(row.token_ids, row.offsets[1:])
    ]
    encoded_docs = [[*encode_token_ids(library, text), 1] for text in texts]
    assert sorted(actual_pieces) == sorted(
        ids[start : start + 512]
        for ids in encoded_docs
        for start in range(0, len(ids), 512)
    )
    assert max(len(row.token_ids) for row in sequences) == 512


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_batch_encoding_matches_tokenizers_library(vocabulary, library, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="drop white space"):
        load_word_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_job_matches_brute_force(spark, small_dir, library):
    expected = []
    for row in read_sample_table(small_dir, "documents"):
        ids = [*encode_token_ids(library, row["text"]), 1]
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
                )
            )
    rows = packed_pieces(spark, small_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = compute_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sequence_lengths == reference_best_fit([row[3] for row in expected], 4096)

"""Byte-level BPE encoding and decoding, producing the same ids as the tokenizers library.

No merge can join two bytes that are never adjacent in a vocabulary token, so such a pair is a safe split point, like
the start of a word. Each batch is split at all of these points, each distinct fragment is encoded once and
independently, and the resulting ids are concatenated. Neither encoding nor decoding requires a shuffle.
"""

import json
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundnav.llm.arrays import (
    concat_lists,
    from_bytes,
    lengths_to_offsets,
    expand_ranges,
    to_bytes,
    decode_utf8,
)
from fundnav.llm.frames import with_batch_results
from fundnav.llm.merges import BpeModel, byte_alphabet
from fundnav.llm.pretokenizer import word_start_mask
from fundnav.llm.word_bpe import WordVocabulary


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


class Vocabulary:
    """Tokens and merges loaded from a JSON file in the format of the tokenizers library."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        token_to_id = spec["model"]["vocab"]
        alphabet = byte_alphabet()
        tokens = {
            token_id: bytes(alphabet[char] for char in token)
            for token, token_id in token_to_id.items()
        }

        self._joinable = np.zeros((256, 256), bool)
        for pair in {pair for token in tokens.values() for pair in pairwise(token)}:
            self._joinable[pair] = True

        self._special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._merges = BpeModel(spec["model"], self._special_ids)
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        tokens |= {token_id: token for token, token_id in self._special_ids.items()}
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_bytes(decode_utf8(texts))
        split_points = self.certain_cuts(data, offsets)
        fragments = from_bytes(data, split_points).dictionary_encode()
        encoded = self._merges.encode(fragments.dictionary).take(fragments.indices)
        return concat_lists(encoded, np.searchsorted(split_points, offsets))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._tokens) - 1
        data, offsets = to_bytes(
            self._tokens.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return decode_utf8(from_bytes(data, offsets[lengths_to_offsets(lengths)]))

    def certain_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the safe split points of the texts delimited by ``offsets``. Each special token is one fragment."""
        specials = [
            match.span()
            for bounds in pairwise(offsets)
            for match in self._special.finditer(data.data, *bounds)
        ]
        starts, stops = np.array(specials, np.int64).reshape(-1, 2).T
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[starts] = is_boundary[stops] = True
        split_mask = word_start_mask(data, is_boundary)
        split_mask[1:-1] |= ~self._joinable[data[:-1], data[1:]]
        split_mask[expand_ranges(starts + 1, stops - starts - 1)] = False
        return np.flatnonzero(split_mask)


def encode(
    docs: DataFrame, vocabulary: Vocabulary | WordVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column, without truncation. Null or empty text produces an empty list.

    Special tokens that appear in the text are mapped to their ids; none are inserted. Rows are encoded independently,
    including duplicates, and empty input returns no rows.
    """
    return with_batch_results(
        docs,
        text_column,
        lambda texts: [vocabulary.encode(texts)],
        "token_ids array<int>",
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column, including special tokens. A null list produces an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return with_batch_results(
        df, ids_column, lambda id_lists: [vocabulary.decode(id_lists)], "decoded string"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one step, so that each task needs one Python worker instead of two."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        id_lists = vocabulary.encode(texts)
        return [id_lists, vocabulary.decode(id_lists)]

    return with_batch_results(
        docs, text_column, encode_and_decode, "token_ids array<int>, decoded string"
    )

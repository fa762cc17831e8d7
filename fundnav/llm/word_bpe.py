"""BPE with end-of-word suffixes on lowercased text with whitespace removed. Token ids match the tokenizers library.

Tokens never span whitespace, so each distinct word in a batch is encoded once. Encoding is vectorised, which is many
times faster than the library. Only words that need more than simple lowercasing fall back to the library.
"""

import json
import re
import unicodedata
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase

from fundnav.llm.arrays import (
    WHITESPACE,
    concat_lists,
    from_bytes,
    split_words,
    to_bytes,
    decode_utf8,
)
from fundnav.llm.merges import BpeModel
from fundnav.llm.pretokenizer import SPACELESS_PATTERN, spaceless_match_offsets

# The expected normalizer and pre-tokenizer steps, as serialised in a tokenizer file.
_NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": SPACELESS_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def _require_word_level(spec: dict) -> None:
    model = spec["model"]
    normalizer = spec["normalizer"] or {}
    pre_tokenizer = spec["pre_tokenizer"] or {}
    steps = [
        *normalizer.get("normalizers", []),
        *pre_tokenizer.get("pretokenizers", []),
    ]
    unsupported_options = [
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        *(
            token["normalized"] or re.search(r"\s", token["content"])
            for token in spec["added_tokens"]
        ),
    ]
    if model["type"] != "BPE" or steps != _NORMALIZER_STEPS or any(unsupported_options):
        raise ValueError(
            "Only BPE tokenizers that lower-case words and drop white space are supported."
        )


class WordVocabulary:
    """A vocabulary for ``bpe.encode``, loaded from a JSON file in the tokenizers library format."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self._definition)
        _require_word_level(spec)
        self._merges = BpeModel(spec["model"], {})
        self._special_tokens = [token["content"] for token in spec["added_tokens"]]

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def encode(self, texts: pa.Array) -> pa.Array:
        words = split_words(decode_utf8(texts), WHITESPACE, keep_case=True)
        distinct_words = words.vocabulary.cast(pa.large_string())
        needs_fallback = self._is_unusual(distinct_words)
        fallback_words = distinct_words.filter(needs_fallback).to_pylist()
        fallback_ids = [
            self._library.encode(word, add_special_tokens=False).ids
            for word in fallback_words
        ]
        fast_path_ids = self._encode_plain(distinct_words.filter(~needs_fallback))
        indices = (
            np.where(
                needs_fallback,
                len(fast_path_ids) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )
        encoded = pa.concat_arrays(
            [fast_path_ids, pa.array(fallback_ids, fast_path_ids.type)]
        )
        return concat_lists(encoded.take(indices[words.ids]), words.offsets)

    def _is_unusual(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words that must fall back to the tokenizers library.

        These are words that are not in NFC, or that contain a special token, uncommon whitespace or a character that
        Arrow and the library lowercase differently.
        """
        text = to_bytes(words)[0].tobytes().decode()
        chars = list(
            map(
                chr,
                np.flatnonzero(
                    np.bincount(np.frombuffer(text.encode("utf-32-le"), np.uint32))
                ),
            )
        )
        case_pairs = zip(chars, pc.utf8_lower(pa.array(chars, pa.string())).to_pylist())
        fallback_chars = [
            char
            for char, lower in case_pairs
            if char.isspace() or lower != Lowercase().normalize_str(char)
        ]
        needs_fallback = np.zeros(len(words), bool)
        for substring in [
            *fallback_chars,
            *(token for token in self._special_tokens if token in text),
        ]:
            needs_fallback |= pc.match_substring(words, substring).to_numpy(
                zero_copy_only=False
            )
        if not unicodedata.is_normalized("NFC", text):
            needs_fallback |= [
                not unicodedata.is_normalized("NFC", word) for word in words.to_pylist()
            ]
        return needs_fallback

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        data, offsets = to_bytes(pc.utf8_lower(words))
        split_offsets = spaceless_match_offsets(data, offsets)
        pretokens = from_bytes(data, split_offsets).dictionary_encode()
        encoded = self._merges.encode(pretokens.dictionary).take(pretokens.indices)
        return concat_lists(encoded, np.searchsorted(split_offsets, offsets))

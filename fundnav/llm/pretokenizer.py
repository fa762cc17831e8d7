"""Vectorized detection of BPE pre-tokenizer word boundaries over a batch of texts."""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from fundnav.llm.arrays import run_start_mask

# Word pattern for tokenizers that drop whitespace and split numbers into single digits.
SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# One probe per character class: letter, number and other. A character that merges with none of them is whitespace.
_PROBE_CHARS = "a0!"
_NUMBER = _PROBE_CHARS.index("0")
_WHITE_SPACE = len(_PROBE_CHARS)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point by probing the tokenizers library, whose Unicode version differs from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    char_classes = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    char_classes[code_points] = _WHITE_SPACE
    for code_point in np.flatnonzero(char_classes):
        for char_class, probe in enumerate(_PROBE_CHARS):
            if len(pre_tokenize(probe + chr(code_point))) == 1:
                char_classes[code_point] = char_class
    return char_classes[code_points]


def _decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets and code points of the characters in UTF-8 ``data``."""
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return char_offsets, np.frombuffer(
        data.tobytes().decode().encode("utf-32-le"), np.uint32
    )


def _split_contractions(
    is_start: np.ndarray, code_points: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True


def word_start_mask(data: np.ndarray, boundary_mask: np.ndarray) -> np.ndarray:
    r"""Return a mask over the bytes of UTF-8 ``data``, plus its end, marking the byte-level pre-tokenizer's word starts:

        's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

    ``boundary_mask`` has the same length as the result. It marks the start of each text and the end of the last one.
    """
    char_offsets, code_points = _decode_code_points(data)
    char_classes = _classify_code_points(code_points)
    is_boundary = boundary_mask[char_offsets]
    is_start = np.append(run_start_mask(char_classes), True)

    # The last whitespace character before a word is split from its run, and becomes part of the word if it is a plain space.
    is_space = char_classes == _WHITE_SPACE
    leading_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_start[leading_spaces] = True
    is_start[leading_spaces + 1] = code_points[leading_spaces] != ord(" ")
    is_start |= is_boundary
    _split_contractions(is_start, code_points, is_boundary)

    byte_mask = np.zeros(len(boundary_mask), bool)
    byte_mask[char_offsets] = is_start
    return byte_mask


def spaceless_match_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of ``SPACELESS_PATTERN`` matches in the whitespace-free texts delimited by ``offsets``."""
    char_offsets, code_points = _decode_code_points(data)
    char_classes = _classify_code_points(code_points)
    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[np.searchsorted(char_offsets, offsets)] = True
    is_start = (
        np.append(run_start_mask(char_classes) | (char_classes == _NUMBER), True)
        | is_boundary
    )
    _split_contractions(is_start, code_points, is_boundary)
    return char_offsets[is_start]

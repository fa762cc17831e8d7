"""NumPy views of Arrow batches, for vectorized text processing within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"

_ALL_BYTES = bytes(range(256))

# Arrow's BinaryView layout. Values of up to 12 bytes are stored inline and use a different layout.
_BINARY_VIEW_DTYPE = np.dtype(
    [("length", "i4"), ("prefix", "V4"), ("buffer", "i4"), ("offset", "i4")]
)
_MIN_VIEW_LENGTH = 13


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, start + length)`` ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with the SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. This is the inverse of ``to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gather_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate byte ranges, which may overlap. Whole ranges are copied through binary views where possible."""
    starts = starts[lengths > 0]
    lengths = lengths[lengths > 0]
    if (
        not len(starts)
        or lengths.min() < _MIN_VIEW_LENGTH
        or len(data) > np.iinfo(np.int32).max
    ):
        return data[expand_ranges(starts, lengths)]
    views = np.zeros(len(starts), _BINARY_VIEW_DTYPE)
    views["length"], views["offset"] = lengths, starts
    views["prefix"] = np.ndarray(len(data) - 3, "V4", data, strides=(1,))[starts]
    buffers = [None, pa.py_buffer(views.view(np.uint8)), pa.py_buffer(data)]
    return to_bytes(pa.Array.from_buffers(pa.binary_view(), len(views), buffers))[0]


def decode_utf8(values: pa.Array) -> pa.Array:
    """Decode values as UTF-8, replacing invalid bytes with U+FFFD. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()]
        )


def concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists in each segment defined by ``offsets`` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build one list of structs per segment defined by ``offsets``."""
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


class WordBatch(NamedTuple):
    """Dictionary-encoded words. Text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``, which index ``vocabulary``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(
    texts: pa.Array, separators: bytes, keep_case: bool = False
) -> WordBatch:
    """Split texts on runs of the given ASCII separators, lowercasing A-Z unless ``keep_case`` is set."""
    data, offsets = to_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in _ALL_BYTES)), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = raw.translate(None if keep_case else _ALL_BYTES.lower(), separators)
    words = from_bytes(
        word_bytes, lengths_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return WordBatch(
        words.indices.to_numpy(), np.searchsorted(starts, offsets), words.dictionary
    )

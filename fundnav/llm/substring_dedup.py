"""Exact substring deduplication with suffix arrays: remove passages that also occur in an earlier document.

A *window* is the ``length``-byte substring at a given position in a document. Its *anchor* (minimizer) is the minimum
hash of its 12-byte substrings. Equal windows have equal anchors, and consecutive windows usually share one. The corpus
is therefore split into segments and sharded by anchor, so all copies of a window land in the same shard. Each task
sorts the suffixes of its shards; adjacent suffixes with a common prefix of ``length`` bytes are duplicates.

An anchor that would skew a task, such as one inside a boilerplate line, is *hot*. Its windows are also suffix-sorted
before the shuffle, which resolves all but the earliest copies in each batch. The remaining windows are sharded
individually by the hash of their full contents. Hot anchors are detected by sampling, which affects only the
partitioning and never the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundnav.llm.arrays import (
    bounded_slices,
    run_start_mask,
    group_offsets,
    owners,
    expand_ranges,
    build_struct_lists,
    to_bytes,
)
from fundnav.llm.frames import (
    ROW_COLUMN,
    join_large_table,
    named,
    pack_rows,
    get_parallelism,
    rebatch,
    text_or_empty,
    unpack_rows,
    with_batch_results,
)
from fundnav.llm.stretches import (
    STRETCH_DTYPE,
    Exchange,
    Stretches,
    build_contiguous_segments,
    unpack_segments,
)
from fundnav.llm.suffix_array import common_prefix_lengths, sort_suffixes

_ANCHOR_BYTES = 12
_BATCH_BYTES = 4 << 20
_CACHE_BYTES = 1 << 16
_HOT_WINDOWS_PER_SORT = 1 << 18

# Segments overlap, so including headers they take about five times the size of their text. This leaves headroom.
_LOAD_PER_TEXT_BYTE = 8

# An anchor is hot if it accounts for at least this fraction of a task's windows in a sample of this many bytes per task.
_HOT_LOAD_FRACTION = 1 / 8
_SAMPLE_BYTES_PER_TASK = 1 << 15
_MAX_HOT_ANCHORS = 1 << 20

# Sampled anchor counts are aggregated in buckets, with one bucket per this many sampled bytes.
_SAMPLE_BYTES_PER_BUCKET = 1 << 20

_SPANS_SCHEMA = "doc long, variant long, spans array<struct<start: int, stop: int>>"


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit hash of every ``width``-byte substring of ``data``."""
    words = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    hashes = np.zeros(len(data) - width + 1, np.uint32)
    for offset in [*range(0, width - 4, 4), width - 4]:
        hashes ^= hashes >> 15
        hashes += words[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor of every window, using a sliding minimum whose range doubles on each pass."""
    covered_bytes = min(_ANCHOR_BYTES, length)
    min_hashes = _rolling_hashes(data, covered_bytes)
    covered_hashes = 1
    while covered_bytes < length:
        step = min(covered_hashes, length - covered_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_hashes = covered_hashes + step
        covered_bytes = covered_bytes + step
    return min_hashes


def _split_by_anchor(
    batch: pa.RecordBatch, length: int
) -> tuple[Stretches, np.ndarray]:
    """Split a batch of text pieces into segments, and return the segments and their anchors."""
    data, offsets = to_bytes(batch["piece"])
    chunk_starts = range(0, len(data) - length + 1, _CACHE_BYTES)
    anchors = np.concatenate(
        [
            _compute_anchors(data[start : start + _CACHE_BYTES + length - 1], length)
            for start in chunk_starts
        ]
    )
    stops = offsets[1:] - length + 1
    boundaries = np.append(run_start_mask(anchors), True)
    boundaries[offsets[:-1]] = boundaries[stops] = True
    boundaries = np.flatnonzero(boundaries)
    piece_ids = owners(np.searchsorted(boundaries[:-1], offsets))
    is_within_piece = boundaries[:-1] < stops[piece_ids]
    segment_starts = boundaries[:-1][is_within_piece]
    window_counts = np.diff(boundaries)[is_within_piece]
    piece_ids = piece_ids[is_within_piece]
    headers = np.zeros(len(segment_starts), STRETCH_DTYPE)
    headers["doc"], headers["variant"] = (
        batch["doc"].to_numpy()[piece_ids],
        batch["variant"].to_numpy()[piece_ids],
    )
    headers["start"] = (batch["start"].to_numpy() - offsets[:-1])[
        piece_ids
    ] + segment_starts
    headers["windows"], headers["size"] = window_counts, window_counts + length - 1
    return Stretches(headers, data, segment_starts), anchors[segment_starts]


def _find_duplicate_windows(shard: Stretches, length: int) -> np.ndarray:
    """Return the sorted positions of windows in a compacted shard that also occur there under a smaller document ID."""
    order = sort_suffixes(
        shard.data, expand_ranges(shard.at, shard.heads["windows"]), length
    )
    is_group_start = common_prefix_lengths(shard.data, order, length) < length
    non_unique = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
    positions = order[non_unique]
    group_starts = np.flatnonzero(is_group_start[non_unique])
    doc_ids = shard.heads["doc"][
        owners(np.append(shard.at, len(shard.data)))[positions]
    ]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_starts),
        np.diff(group_starts, append=len(doc_ids)),
    )
    return np.sort(positions[doc_ids > min_doc_ids])


def _select_windows(
    segments: Stretches, positions: np.ndarray, *keys: np.ndarray
) -> Stretches:
    """Return zero-size segments for the windows at the sorted ``positions``, also splitting wherever a key changes."""
    segment_ids = np.searchsorted(segments.at, positions, "right") - 1
    run_offsets = group_offsets(
        segment_ids, positions - np.arange(len(positions)), *keys
    )
    run_starts = positions[run_offsets[:-1]]
    segment_ids = segment_ids[run_offsets[:-1]]
    headers = segments.heads.take(segment_ids)
    headers["start"] += run_starts - segments.at[segment_ids]
    headers["windows"], headers["size"] = np.diff(run_offsets), 0
    return Stretches(headers, segments.data, run_starts)


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    """The three executor-side stages: segment the documents, suffix-sort the shards, and merge duplicates into spans."""

    length: int
    exchange: Exchange
    hot_anchors: Broadcast
    load_bytes: int

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Stretches]:
        for batch in rebatch(batches, "piece", _BATCH_BYTES):
            segments, anchors = _split_by_anchor(batch, self.length)
            segments.heads["shard"] = self.exchange.shard_of(anchors)
            is_hot = np.isin(anchors, self.hot_anchors.value)
            yield segments.take(np.flatnonzero(~is_hot))
            hot_indices = np.flatnonzero(is_hot)
            for chunk in bounded_slices(
                segments.heads["windows"][hot_indices], _HOT_WINDOWS_PER_SORT
            ):
                yield from self._scatter(segments.take(hot_indices[chunk]).compacted())

    def sort(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Stretches]:
        """Find the duplicate windows in each shard.

        A task's input normally fits in one chunk. If not, only each window's earliest copies carry over to the next.
        """
        shard_state: dict[int, tuple[Stretches, np.ndarray]] = {}
        for chunk in unpack_segments(batches, self.load_bytes):
            is_resolved = chunk.heads["size"] == 0
            duplicate_headers = [chunk.heads[is_resolved]]
            unresolved = chunk.take(np.flatnonzero(~is_resolved))
            for shard_id, shard in unresolved.grouped(unresolved.heads["shard"]):
                shard = shard.compacted()
                if shard_id in shard_state:
                    shard = self._others(*shard_state[shard_id]).followed_by(shard)
                shard_state[shard_id] = shard, _find_duplicate_windows(
                    shard, self.length
                )
                duplicate_headers.append(self._settled(*shard_state[shard_id]).heads)
            yield build_contiguous_segments(np.concatenate(duplicate_headers))

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        [(headers, _, _)] = unpack_segments(batches)
        headers = headers[
            np.lexsort([headers["start"], headers["variant"], headers["doc"]])
        ]
        starts = headers["start"]
        stops = headers["start"] + headers["windows"] + (self.length - 1)
        is_doc_start = run_start_mask(headers["doc"], headers["variant"])
        is_span_start = is_doc_start | (starts > np.roll(stops, 1))
        offsets = np.append(
            np.flatnonzero(is_doc_start[is_span_start]), is_span_start.sum()
        )
        spans = build_struct_lists(
            offsets, start=starts[is_span_start], stop=stops[np.roll(is_span_start, -1)]
        )
        yield pa.record_batch(
            {
                "doc": headers["doc"][is_doc_start],
                "variant": headers["variant"][is_doc_start],
                "spans": spans,
            }
        )

    def _settled(
        self, segments: Stretches, duplicate_positions: np.ndarray
    ) -> Stretches:
        """Return the duplicate windows, sharded by document for the merge stage."""
        duplicates = _select_windows(segments, duplicate_positions)
        duplicates.heads["shard"] = self.exchange.shard_of(
            duplicates.heads["doc"] ^ duplicates.heads["variant"]
        )
        return duplicates

    def _others(
        self, segments: Stretches, duplicate_positions: np.ndarray, *keys: np.ndarray
    ) -> Stretches:
        """Return the windows not at ``duplicate_positions``, also splitting wherever a per-position key changes."""
        positions = np.setdiff1d(
            expand_ranges(segments.at, segments.heads["windows"]),
            duplicate_positions,
            assume_unique=True,
        )
        remaining = _select_windows(
            segments, positions, *(key[positions] for key in keys)
        )
        remaining.heads["size"] = remaining.heads["windows"] + (self.length - 1)
        return remaining

    def _scatter(self, hot_segments: Stretches) -> Iterator[Stretches]:
        duplicate_positions = _find_duplicate_windows(hot_segments, self.length)
        hashes = _rolling_hashes(hot_segments.data, self.length)
        remaining = self._others(hot_segments, duplicate_positions, hashes)
        remaining.heads["shard"] = self.exchange.shard_of(hashes[remaining.at])
        yield from (self._settled(hot_segments, duplicate_positions), remaining)


def _pieces(texts: DataFrame, length: int, piece_bytes: int) -> DataFrame:
    """Split texts into overlapping pieces, with each window in exactly one. Drop texts with a null ID or no full window."""
    size = F.octet_length("text")
    starts = F.explode(F.sequence(F.lit(0), size - length, F.lit(piece_bytes)))
    return (
        texts.filter(F.isnotnull("doc") & (size >= length))
        .select("doc", "variant", "text", starts.alias("start"))
        .withColumn(
            "piece", F.substring("text", F.col("start") + 1, piece_bytes + length - 1)
        )
        .drop("text")
    )


def _count_windows_by_anchor(
    anchors: np.ndarray, window_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct anchors and the total window count for each."""
    unique_anchors, inverse = np.unique(anchors, return_inverse=True)
    return unique_anchors.astype(np.int64), np.bincount(inverse, window_counts).astype(
        np.int64
    )


def _find_hot_anchors(
    pieces_df: DataFrame, length: int, total_bytes: int, num_tasks: int
) -> np.ndarray:
    """Detect hot anchors from a sample. Each batch pre-aggregates window counts by anchor and emits one row per bucket."""
    sampled_bytes = min(total_bytes, num_tasks * _SAMPLE_BYTES_PER_TASK)
    num_buckets = sampled_bytes // _SAMPLE_BYTES_PER_BUCKET + 1

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "piece", _BATCH_BYTES):
            segments, anchors = _split_by_anchor(batch, length)
            anchors, window_counts = _count_windows_by_anchor(
                anchors, segments.heads["windows"]
            )
            # Anchors are minimum hashes, so only their low bits are uniformly distributed.
            order = np.argsort(anchors % num_buckets, kind="stable")
            bucket_ids = (anchors[order] % num_buckets).astype(np.int32)
            offsets = group_offsets(bucket_ids)
            list_columns = [
                pa.ListArray.from_arrays(offsets, values[order])
                for values in (anchors, window_counts)
            ]
            yield pa.record_batch(
                [bucket_ids[offsets[:-1]], *list_columns],
                ["bucket", "anchors", "loads"],
            )

    def filter_hot_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partial_counts := [
            [batch[name].flatten().to_numpy() for name in ("anchors", "loads")]
            for batch in batches
        ]:
            anchors, window_counts = _count_windows_by_anchor(
                *np.concatenate(partial_counts, axis=1)
            )
            is_hot = window_counts >= sampled_bytes / num_tasks * _HOT_LOAD_FRACTION
            yield pa.record_batch(
                {"anchor": anchors[is_hot], "load": window_counts[is_hot]}
            )

    sample_df = pieces_df.sample(sampled_bytes / max(total_bytes, 1), seed=0)
    counts_df = sample_df.mapInArrow(
        count_windows, "bucket int, anchors array<long>, loads array<long>"
    )
    bucketed_df = counts_df.repartitionById(num_buckets, "bucket")
    hot_anchors_df = bucketed_df.mapInArrow(
        filter_hot_anchors, "anchor long, load long"
    ).orderBy(F.desc("load"))
    return np.array(
        hot_anchors_df.limit(_MAX_HOT_ANCHORS).agg(F.collect_list("anchor")).first()[0],
        np.uint32,
    )


def _compress(texts: pa.Array) -> list:
    compress = zstandard.ZstdCompressor(level=1).compress
    return [[compress(text.as_py()) for text in texts]]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(compressed: bytes, removed_spans: list[dict]) -> bytes:
        text = zstandard.decompress(compressed)
        boundaries = [
            0,
            *(
                offset
                for span in removed_spans or []
                for offset in (span["start"], span["stop"])
            ),
            len(text),
        ]
        return b"".join(
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )

    return pa.array(
        (
            strip_spans(text.as_py(), removed_spans.as_py())
            for text, removed_spans in zip(texts, spans)
        ),
        pa.binary(),
    )


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    task_bytes: int = 8 << 20,
    fan_out: int = 4096,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also occurs in a document with a smaller ID.

    Returns each row with its text column replaced by ``kept_bytes`` and the maximal ``removed_spans``, as (start, stop)
    byte offsets. Matches are computed on the original input and never cross document boundaries. A span boundary may
    fall inside a multi-byte character. Texts of any length are processed in full, and empty input returns no rows.

    Null text is treated as empty. Rows with the same integer ID are not deduplicated against each other, and each is
    evaluated on its own text. Rows with a null ID are excluded from matching and keep their text. ``task_bytes`` is
    the amount of text whose windows one task sorts, and ``fan_out`` is the maximum number of tasks a batch is sent to
    in one shuffle; neither affects the result.
    """
    if length < 4 or fan_out < 2:
        raise ValueError("The length must be at least 4 and the fan-out at least 2.")
    spark = docs.sparkSession
    doc_id = named(id_column).cast("long")
    text = text_or_empty(text_column).cast("binary")
    id_stats_df = docs.groupBy(doc_id.alias("doc")).agg(
        F.count(doc_id).alias("rows"), F.sum(F.octet_length(text)).alias("size")
    )
    max_rows_per_id, total_bytes = (
        value or 0 for value in id_stats_df.agg(F.max("rows"), F.sum("size")).first()
    )
    variant = F.xxhash64(text) if max_rows_per_id > 1 else F.lit(0).cast("long")
    texts_df = pack_rows(docs, doc=doc_id, variant=variant, text=text).withColumn(
        ROW_COLUMN, F.col(ROW_COLUMN).dropFields(f"`{text_column}`")
    )

    exchange = Exchange(
        max(get_parallelism(spark), math.ceil(total_bytes / task_bytes)), fan_out
    )
    pieces_df = _pieces(texts_df, length, min(task_bytes, _BATCH_BYTES))
    if max_rows_per_id > 1:
        pieces_df = pieces_df.distinct()
    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(pieces_df, length, total_bytes, exchange.tasks)
    )
    finder = _DuplicateSpanFinder(
        length, exchange, hot_anchors, _LOAD_PER_TEXT_BYTE * task_bytes
    )
    # Sort for determinism, so a retried task resolves the same hot windows before the shuffle as its first attempt.
    shards_df = exchange.deal(
        pieces_df.sortWithinPartitions("doc", "variant", "start"), finder.cut
    )
    spans_df = exchange.deal(shards_df, finder.sort).mapInArrow(
        finder.merge, _SPANS_SCHEMA
    )

    compressed_df = with_batch_results(texts_df, "text", _compress, "text binary")
    return unpack_rows(
        join_large_table(compressed_df, spans_df, ["doc", "variant"]),
        kept_bytes=F.arrow_udf(_remove_spans, "binary")("text", "spans"),
        removed_spans=F.coalesce("spans", F.array()),
    )

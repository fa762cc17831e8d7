"""Document segments and their serialization for shuffles.

A segment (``Stretches`` holds a batch of them) is a run of consecutive windows in one document, about twenty on
average. One Spark row per segment would cost more than all the sorting, so the segments of a batch that go to the
same task are packed into a single compressed row.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fundnav.llm.arrays import (
    bounded_slices,
    gather_bytes,
    group_offsets,
    lengths_to_offsets,
    splitmix64,
)

# Segment header. ``start`` is the offset of the first window in its document. ``size`` is the payload size in
# bytes, which is zero once all of the segment's windows are known to be duplicates.
STRETCH_DTYPE = np.dtype(
    [
        ("shard", "i8"),
        ("doc", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("size", "i4"),
    ]
)

_PACKED_SEGMENTS_SCHEMA = "task int, heads binary, data binary"
_SHARDS_PER_TASK = 32
_COPY_CHUNK_BYTES = 1 << 20
_PASSTHROUGH_BATCH_BYTES = 32 << 20


class Stretches(NamedTuple):
    """A batch of segments with ``STRETCH_DTYPE`` headers in ``heads``. Segment ``i``'s payload starts at ``data[at[i]]``."""

    heads: np.ndarray
    data: np.ndarray
    at: np.ndarray

    def take(self, indices: np.ndarray) -> "Stretches":
        return Stretches(self.heads.take(indices), self.data, self.at[indices])

    def compacted(self) -> "Stretches":
        """Return the same segments with their payloads copied, in order, into a contiguous buffer."""
        sizes = self.heads["size"]
        chunks = [
            gather_bytes(self.data, self.at[chunk], sizes[chunk])
            for chunk in bounded_slices(sizes, _COPY_CHUNK_BYTES)
        ]
        return build_contiguous_segments(self.heads, b"".join(chunks))

    def followed_by(self, other: "Stretches") -> "Stretches":
        headers = np.concatenate([self.heads, other.heads])
        data = np.concatenate([self.data, other.data])
        return Stretches(
            headers, data, np.concatenate([self.at, other.at + len(self.data)])
        ).compacted()

    def grouped(self, keys: np.ndarray) -> Iterator[tuple[int, "Stretches"]]:
        order = np.argsort(keys, kind="stable")
        for start, stop in pairwise(group_offsets(keys[order])):
            yield int(keys[order[start]]), self.take(order[start:stop])


def build_contiguous_segments(
    headers: np.ndarray, data: bytes | np.ndarray = b""
) -> Stretches:
    """Build segments whose payloads are stored contiguously in ``data``."""
    return Stretches(
        headers, np.frombuffer(data, np.uint8), lengths_to_offsets(headers["size"])[:-1]
    )


def unpack_segments(
    batches: Iterable[pa.RecordBatch], chunk_bytes: float = math.inf
) -> Iterator[Stretches]:
    """Decompress packed rows and yield their segments in chunks of about ``chunk_bytes``."""
    headers, data = bytearray(), bytearray()
    for batch in batches:
        for byte_planes, payload in zip(batch["heads"], batch["data"]):
            if len(headers) + len(data) >= chunk_bytes:
                yield build_contiguous_segments(
                    np.frombuffer(headers, STRETCH_DTYPE), data
                )
                headers, data = bytearray(), bytearray()
            byte_planes = np.frombuffer(
                zstandard.decompress(byte_planes.as_py()), np.uint8
            )
            headers += byte_planes.reshape(STRETCH_DTYPE.itemsize, -1).T.copy().data
            data += zstandard.decompress(payload.as_py())
    yield build_contiguous_segments(np.frombuffer(headers, STRETCH_DTYPE), data)


SegmentProducer = Callable[[Iterator[pa.RecordBatch]], Iterator[Stretches]]


def _pass_through_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Stretches]:
    return unpack_segments(batches, _PASSTHROUGH_BATCH_BYTES)


@dataclass(frozen=True)
class Exchange:
    """Shuffles segments into ``tasks`` partitions by shard.

    Each batch is split into at most ``fan_out`` packed rows, which keeps the rows large. With more tasks than that,
    the shuffle runs in multiple stages: segments go to any task in the target group first and are forwarded from there.
    """

    tasks: int
    fan_out: int

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return splitmix64(keys) % (self.tasks * _SHARDS_PER_TASK)

    def deal(self, df: DataFrame, producer: SegmentProducer) -> DataFrame:
        """Pack and shuffle the segments that ``producer`` builds from ``df``. Each output partition holds whole shards."""
        group_sizes = [1]
        while group_sizes[-1] * self.fan_out < self.tasks:
            group_sizes.append(group_sizes[-1] * self.fan_out)
        for group_size in reversed(group_sizes):
            df = df.mapInArrow(
                self._packer(producer, group_size), _PACKED_SEGMENTS_SCHEMA
            ).repartitionById(self.tasks, "task")
            producer = _pass_through_segments
        return df

    def _packer(self, producer: SegmentProducer, group_size: int) -> Callable:
        def pack_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            compress = zstandard.ZstdCompressor(level=3).compress
            for segments in producer(batches):
                for group_id, group in segments.grouped(
                    segments.heads["shard"] // (_SHARDS_PER_TASK * group_size)
                ):
                    first_task = group_id * group_size
                    target_task = pa.array(
                        [
                            first_task
                            + partition_id % min(group_size, self.tasks - first_task)
                        ],
                        pa.int32(),
                    )
                    # Adjacent headers share most of their bytes, so they compress best when transposed into byte planes.
                    byte_planes = (
                        group.heads.view(np.uint8)
                        .reshape(-1, STRETCH_DTYPE.itemsize)
                        .T.ravel()
                    )
                    compressed_columns = {
                        "heads": [compress(byte_planes)],
                        "data": [compress(group.compacted().data)],
                    }
                    yield pa.record_batch({"task": target_task, **compressed_columns})

        return pack_segments

"""Shuffle per-word records in compressed packets to avoid one Spark row per word.

Counting n-grams produces about one record per word, and shuffling them as rows would write several times the corpus
size. Instead, each task packs its records into one compressed *packet* per destination, Spark shuffles the packets,
and the receiving task unpacks them into arrays. A record consists of a few unsigned integers.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from viewmart.llm.arrays import run_starts

PACKETS_SCHEMA = "bucket long, parcel binary"

# Smaller values fit in three bytes. All others are replaced with this sentinel and stored separately.
_WIDE = (1 << 24) - 1
_RELAY_BYTES = 4 << 20


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T[:width]


def _pack(columns: Sequence[np.ndarray], compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialize columns, delta-encoding the first and compressing each byte plane in its own block."""
    deltas = columns[0].copy()
    deltas[1:] -= columns[0][:-1]
    parts = []
    for column in (deltas, *columns[1:]):
        parts += [
            _to_byte_planes(np.minimum(column, _WIDE)),
            _to_byte_planes(column[column >= _WIDE]),
        ]
    shapes = [size for part in parts for size in part.shape]
    stream = compressor.compressobj()
    chunks = [stream.compress(struct.pack(f"<B{len(shapes)}I", len(shapes), *shapes))]
    for part in parts:
        for plane in part:
            chunks += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, stream.flush()])


def _unpack(
    packet: bytes, decompressor: zstandard.ZstdDecompressor
) -> list[np.ndarray]:
    payload = decompressor.decompressobj().decompress(packet)
    shapes = struct.unpack_from(f"<{payload[0]}I", payload, 1)
    offset, parts = 1 + 4 * len(shapes), []
    for width, length in zip(shapes[0::2], shapes[1::2]):
        values = np.zeros((length, 8), np.uint8)
        values.T[:width] = np.frombuffer(
            payload, np.uint8, width * length, offset
        ).reshape(width, length)
        parts.append(values.view("<u8").ravel())
        offset += width * length
    columns = parts[0::2]
    for column, wide_values in zip(columns, parts[1::2]):
        if len(wide_values):
            column[column == _WIDE] = wide_values
    np.cumsum(columns[0], out=columns[0])
    return columns


def unpack_packets(
    packets: Iterable[pa.Scalar], num_columns: int = 0
) -> list[np.ndarray]:
    """Unpack ``packets`` into concatenated columns, or return ``num_columns`` empty arrays if there are no records."""
    decompressor = zstandard.ZstdDecompressor()
    parts = [
        _unpack(packet.as_py(), decompressor) for packet in packets if packet.is_valid
    ]
    return [np.concatenate(column) for column in zip(*parts)] or [
        np.zeros(0, np.uint64)
    ] * num_columns


def _build_packets(
    buckets: np.ndarray, columns: Sequence[np.ndarray], span: int
) -> pa.RecordBatch:
    """Build one packet per range of ``span`` buckets. Records that need further routing include their bucket id."""
    destinations = buckets.astype(np.int64) // span
    order = np.argsort(columns[0])
    order = order[
        np.argsort(
            destinations[order].astype(np.min_scalar_type(destinations.max(initial=0))),
            kind="stable",
        )
    ]
    payload = [
        column.astype(np.uint64, copy=False)
        for column in ([*columns, buckets] if span > 1 else columns)
    ]
    starts = run_starts(destinations[order])
    compressor = zstandard.ZstdCompressor(level=1)
    packets = [
        _pack([column[indices] for column in payload], compressor)
        for indices in np.split(order, starts)[1:]
    ]
    return pa.record_batch(
        {
            "bucket": destinations[order[starts]],
            "parcel": pa.array(packets, pa.binary()),
        }
    )


def _relay(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    def repack(packets: list[pa.Scalar]) -> pa.RecordBatch:
        *columns, buckets = unpack_packets(packets)
        return _build_packets(buckets, columns, span)

    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer += batch["parcel"]
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _RELAY_BYTES:
            yield repack(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield repack(buffer)


@dataclass(frozen=True)
class BucketShuffle:
    """Shuffles records into numbered buckets.

    Splitting a batch into millions of packets would leave one record in each. With more than ``fan_out`` buckets,
    packets are therefore shuffled to bucket ranges first and repacked there, which keeps them large at any scale.
    """

    buckets: int
    fan_out: int = 2048

    def _spans(self) -> list[int]:
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def send(
        self, buckets: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Pack records into ``PACKETS_SCHEMA`` rows for routing to their buckets. Runs inside a task."""
        return _build_packets(buckets, columns, self._spans()[0])

    def delivered(self, packets: DataFrame) -> DataFrame:
        """Route the output of :meth:`send` through any intermediate shuffles so each packet has its final ``bucket``."""
        for span in self._spans()[1:]:
            rebalanced = packets.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            packets = rebalanced.mapInArrow(partial(_relay, span=span), PACKETS_SCHEMA)
        return packets

    def reduce(
        self,
        packets: DataFrame,
        reducer: Callable[[int, Iterator[pa.Array]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``reducer`` to each bucket's id and packet batches, including empty buckets."""

        def reduce_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from reducer(key[0].as_py(), (batch["parcel"] for batch in batches))

        bucket_ids = packets.sparkSession.range(
            self.buckets, numPartitions=1 + self.buckets // 1_000_000
        )
        placeholders = bucket_ids.selectExpr(
            "id AS bucket", "CAST(NULL AS binary) AS parcel"
        )
        return (
            self.delivered(packets)
            .unionByName(placeholders)
            .groupBy("bucket")
            .applyInArrow(reduce_bucket, schema)
        )

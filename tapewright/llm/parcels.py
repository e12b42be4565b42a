"""Shuffle small records in packets: each task batches its records for a partition into one row.

There is one record per word in the corpus. As individual rows they would be several times the size
of the text; split into byte planes and compressed, they are smaller than the text.

A task writing to a million partitions would have very few records for each. Fan-out is therefore
capped at a few thousand partitions, which forward the records as in a butterfly network. Each hop
is a shuffle that resolves one more digit of the target partition id, keeping packets large and the
load balanced across partitions.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tapewright.llm.arrays import sizes_to_offsets, find_runs
from tapewright.llm.tables import estimate_num_partitions

# Down to about 30 records per packet, smaller packets cost fewer shuffle bytes than an extra hop.
FAN_OUT = 8192
PACKET_SCHEMA = "part int, width int, lots int, records int, parcel binary"

_PACKET_ARROW_SCHEMA = pa.schema(
    [(name, pa.int32()) for name in ("part", "width", "lots", "records")]
    + [("parcel", pa.binary())]
)
# A segment holds all records from one sender to one target. It is never split and keeps its order.
_SEGMENT_HEADER_DTYPE = np.dtype(
    [("target", "<i4"), ("sender", "<i4"), ("records", "<i4")]
)
_RESIDUE_BITS = 40


class ShuffleRouter(NamedTuple):
    """Routes records across `parts` partitions, with each task writing to at most `fan_out`."""

    parts: int
    fan_out: int

    def route(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each hash to a partition id and a 40-bit key within it, preserving sort order."""
        range_width = np.uint64((2**64 - 1) // self.parts)
        partition_ids = np.minimum(hashes // range_width, np.uint64(self.parts - 1))
        excess_bits = max(int(range_width).bit_length() - _RESIDUE_BITS, 0)
        return partition_ids, (hashes - partition_ids * range_width) >> np.uint64(
            excess_bits
        )

    def pack(self, targets: np.ndarray, records: np.ndarray, sender: int) -> pa.Table:
        """Pack `records` into first-hop packets for their `targets`. Sender ids should be unique."""
        senders = np.full(len(records), sender, np.int32)
        return self._pack(targets, senders, records, sender, self._strides()[0])

    def deliver(self, packets_df: DataFrame) -> GroupedData:
        """Shuffle the records through all hops and group them by target partition."""
        for stride in self._strides()[1:]:
            packets_df = self._relay(packets_df, stride)
        return self.by_part(packets_df)

    def by_part(self, rows: DataFrame, partition_column: str = "part") -> GroupedData:
        """Group by partition id, one task per id. Hash partitioning would cause collisions."""
        return rows.repartitionById(self.parts, partition_column).groupBy(
            partition_column
        )

    def _strides(self) -> list[int]:
        """Return, per hop, the size of the partition range containing a record and its target."""
        num_hops = next(hops for hops in count(1) if self.fan_out**hops >= self.parts)
        base = next(base for base in count(1) if base**num_hops >= self.parts)
        return [base**remaining_hops for remaining_hops in reversed(range(num_hops))]

    def _relay(self, packets_df: DataFrame, stride: int) -> DataFrame:
        def forward_packets(incoming: pa.Table) -> pa.Table:
            partition_id = incoming["part"][0].as_py()
            outgoing = []
            for width in incoming["width"].unique().to_pylist():
                records, headers = unpack_records(incoming, np.dtype((np.void, width)))
                routing_columns = (
                    np.repeat(headers[name], headers["records"])
                    for name in ("target", "sender")
                )
                outgoing.append(
                    self._pack(*routing_columns, records, partition_id, stride)
                )
            return pa.concat_tables(outgoing)

        return self.by_part(packets_df).applyInArrow(forward_packets, PACKET_SCHEMA)

    def _pack(
        self,
        targets: np.ndarray,
        senders: np.ndarray,
        records: np.ndarray,
        partition_id: int,
        stride: int,
    ) -> pa.Table:
        targets = targets.astype(np.min_scalar_type(self.parts))
        order = np.argsort(targets, kind="stable")
        starts, sizes = find_runs(targets[order], senders[order])
        headers = as_records(
            _SEGMENT_HEADER_DTYPE, targets[order[starts]], senders[order[starts]], sizes
        )
        range_starts = headers["target"] // stride * stride
        next_hops = range_starts + partition_id % np.minimum(
            stride, self.parts - range_starts
        )

        header_starts, header_counts = find_runs(next_hops)
        record_starts, record_ends = sizes_to_offsets(sizes)[
            [header_starts, header_starts + header_counts]
        ]
        header_planes = _as_byte_view(headers).T
        record_planes = _as_byte_view(records).take(order, axis=0).T
        payloads = (
            np.concatenate(
                (
                    header_planes[:, header_start:header_end],
                    record_planes[:, record_start:record_end],
                ),
                axis=None,
            )
            for header_start, header_end, record_start, record_end in zip(
                header_starts, header_starts + header_counts, record_starts, record_ends
            )
        )
        packets = [pa.compress(payload, "zstd", asbytes=True) for payload in payloads]
        widths = np.full(len(header_starts), records.itemsize)
        return pa.table(
            [
                next_hops[header_starts],
                widths,
                header_counts,
                record_ends - record_starts,
                packets,
            ],
            _PACKET_ARROW_SCHEMA,
        )


def build_shuffle_router(documents: DataFrame, partition_bytes: int) -> ShuffleRouter:
    """Build a router with one partition per `partition_bytes` of text, and at least one per core."""
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    return ShuffleRouter(
        max(estimate_num_partitions(documents, partition_bytes), num_cores), FAN_OUT
    )


def filter_packets_by_dtype(packets: pa.Table, dtype: np.dtype) -> pa.Table:
    """Select packets with `dtype` records. Dtypes sharing a shuffle must differ in byte width."""
    return packets.filter(pc.equal(packets["width"], dtype.itemsize))


def unpack_records(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded `dtype` records in segment order, along with the segment headers.

    Each header holds the segment's `target`, `sender` and record count (`records`).
    """
    packets = filter_packets_by_dtype(packets, dtype)
    header_offsets, record_offsets = (
        sizes_to_offsets(packets[name].to_numpy()) for name in ("lots", "records")
    )
    headers = np.empty(header_offsets[-1], _SEGMENT_HEADER_DTYPE)
    records = np.empty(record_offsets[-1], dtype)
    for packet, header_bytes, record_bytes in zip(
        packets["parcel"],
        np.split(_as_byte_view(headers), header_offsets[1:-1]),
        np.split(_as_byte_view(records), record_offsets[1:-1]),
    ):
        payload = pa.decompress(
            packet.as_buffer(), header_bytes.size + record_bytes.size, "zstd"
        )
        planes = np.frombuffer(payload, np.uint8)
        header_bytes[:] = planes[: header_bytes.size].reshape(header_bytes.T.shape).T
        record_bytes[:] = planes[header_bytes.size :].reshape(record_bytes.T.shape).T
    return records, headers


def as_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _as_byte_view(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(-1, records.itemsize)

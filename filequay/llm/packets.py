"""Aggregations and lookups by integer key, with many records packed into each shuffled row.

A corpus has about as many n-grams as words. Shuffling one row per n-gram takes several times the
size of the text; packed into sorted, compressed columns, each n-gram takes only a few bytes.

Keys are ``int64`` matrices and values are ``float64`` matrices, with one column per record. Keys
are hash-partitioned into shards and each sender emits a key only once, so there are no hot keys
and a shard fits in a single task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from filequay.llm.texts import GOLDEN_RATIO

PACKET_SCHEMA = "address bigint, data binary"
_ARROW_PACKET_SCHEMA = pa.schema([("address", pa.int64()), ("data", pa.binary())])

KeyValueArrays = tuple[np.ndarray, np.ndarray]


def pack(records: np.ndarray) -> bytes:
    """Serialize and compress a 64-bit matrix.

    Non-decreasing rows are delta-encoded. Each row is split into byte planes (bytes of equal
    significance), and all-zero planes are omitted.
    """
    width, num_records = records.shape
    encoded = records.copy()
    encoded[:, 1:] -= records[:, :-1]
    is_sorted = encoded.min(axis=1) >= 0
    np.copyto(encoded, records, where=~is_sorted[:, None])
    plane_mask = (np.bitwise_or.reduce(encoded, axis=1) | 1).view(np.uint8).reshape(
        width, 8
    ) > 0
    planes = (
        encoded.view(np.uint8)
        .reshape(width, num_records, 8)
        .transpose(0, 2, 1)[plane_mask]
    )
    header = bytes([width]) + is_sorted.tobytes() + np.packbits(plane_mask).tobytes()
    return header + zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    width = data[0]
    is_sorted, plane_mask = np.frombuffer(data, np.uint8, 2 * width, 1).reshape(
        2, width
    )
    rows, byte_indices = np.unpackbits(plane_mask).reshape(width, 8).nonzero()
    planes = np.frombuffer(zstandard.decompress(data[1 + 2 * width :]), np.uint8)
    records = np.zeros((width, len(planes) // len(rows)), np.int64)
    records.view(np.uint8).reshape(width, -1, 8)[rows, :, byte_indices] = (
        planes.reshape(len(rows), -1)
    )
    for row in is_sorted.nonzero()[0]:
        records[row].cumsum(out=records[row])
    return records


def _unpack_all(packets: pa.Table) -> np.ndarray:
    return np.hstack([unpack(data) for data in packets["data"].to_pylist()])


def _iter_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield record matrices from batches of either plain rows or packets."""
    for batch in batches:
        if batch.schema.names == _ARROW_PACKET_SCHEMA.names:
            yield from (unpack(data.as_py())[1:] for data in batch["data"])
        else:
            yield np.stack(
                [values.to_numpy().view(np.int64) for values in batch.columns]
            )


def _plain_schema(key_columns: list[str], values: list[str]) -> str:
    return ", ".join(
        [f"{name} bigint" for name in key_columns]
        + [f"{name} double" for name in values]
    )


def packets_to_rows(
    packets: DataFrame, key_columns: list[str], values: list[str]
) -> DataFrame:
    """Unpack packets into one row per record."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _iter_matrices(batches):
            columns = [
                *records[: len(key_columns)],
                *records[len(key_columns) :].view(np.float64),
            ]
            yield pa.record_batch(columns, names=key_columns + values)

    return packets.mapInArrow(unpack_batches, _plain_schema(key_columns, values))


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``keys``.

    When they fit, indices are packed into the low bits, since a plain sort is several times faster.
    """
    index_bits = len(keys).bit_length()
    if keys.min() < 0 or keys.max() >> (63 - index_bits):
        return np.argsort(keys, kind="stable")
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return np.bitwise_and(packed, 2**index_bits - 1, out=packed)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in key order, and each record's inverse index."""
    order = _stable_argsort(keys[-1])
    for key_field in keys[:-1][::-1]:
        order = order.take(_stable_argsort(key_field.take(order)))
    sorted_keys = keys.take(order, axis=1)
    is_first = np.concatenate(
        [[True], (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0)]
    )
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return order.compress(is_first), inverse


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> KeyValueArrays:
    unique_indices, inverse = distinct(keys)
    return keys.take(unique_indices, axis=1), np.stack(
        [np.bincount(inverse, row) for row in values]
    )


def _aggregate_shard(shard: pa.Table, width: int) -> KeyValueArrays:
    keys, values = np.split(_unpack_all(shard)[1:], [width])
    return _sum_by_key(keys, values.view(np.float64))


def _rebatch_matrices(
    matrices: Iterable[np.ndarray], min_records: int
) -> Iterator[np.ndarray]:
    """Concatenate matrices into batches of at least ``min_records``; the last may be smaller."""
    buffer, num_buffered = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        num_buffered += matrix.shape[1]
        if num_buffered >= min_records:
            batch = np.hstack(buffer)
            buffer = []
            num_buffered = 0
            yield batch
    if buffer:
        yield np.hstack(buffer)


def _build_packets(
    fields: Sequence[np.ndarray], stride: int, numbered: bool = False
) -> pa.RecordBatch:
    """Build one packet per range of ``stride`` addresses. The first field holds the addresses.

    If ``numbered`` is set, append a field with each record's index in address order.
    """
    order = _stable_argsort(fields[0])
    records = np.empty((len(fields) + numbered, len(order)), np.int64)
    for field, sorted_field in zip(fields, records):
        field.view(np.int64).take(order, out=sorted_field, mode="clip")
    records[len(fields) :] = np.arange(len(order))
    buckets = records[0] // stride
    boundaries = np.flatnonzero(buckets[1:] != buckets[:-1]) + 1
    data = [pack(chunk) for chunk in np.split(records, boundaries, axis=1)]
    return pa.record_batch(
        [buckets[np.append(0, boundaries)], data], schema=_ARROW_PACKET_SCHEMA
    )


@dataclass(frozen=True)
class Exchange:
    """Shuffles records between ``senders`` numbered blocks and ``shards`` key shards.

    A task splits ``batch_records`` records into at most ``fanout`` packets. If there are more
    addresses than that, extra shuffle stages repartition the packets so they stay large at any
    scale.
    """

    shards: int
    senders: int
    batch_records: int
    fanout: int = 1024

    def send(self, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        """Build packets that route each record to the shard of its key."""
        return _build_packets(
            [self._shard_of(keys), *keys, *values], self._strides(self.shards)[0]
        )

    def send_table(
        self,
        df: DataFrame,
        width: int,
        transform: Callable[..., KeyValueArrays] | None = None,
    ) -> DataFrame:
        """Build packets from a DataFrame with ``width`` key columns.

        If given, ``transform`` is applied to each batch first, and its output is summed by key.
        """

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in _rebatch_matrices(
                _iter_matrices(batches), self.batch_records
            ):
                key_values = records[:width], records[width:].view(np.float64)
                yield self.send(
                    *(_sum_by_key(*transform(*key_values)) if transform else key_values)
                )

        return df.mapInArrow(pack_batches, PACKET_SCHEMA)

    def sums(
        self, packets: DataFrame, key_columns: list[str], values: list[str]
    ) -> DataFrame:
        """Sum the values in ``packets`` by key and return one plain row per key."""

        def sum_shard(shard: pa.Table) -> pa.Table:
            unique_keys, totals = _aggregate_shard(shard, len(key_columns))
            return pa.table([*unique_keys, *totals], names=key_columns + values)

        shards = self._delivered(packets, self.shards).groupBy("address")
        return shards.applyInArrow(sum_shard, _plain_schema(key_columns, values))

    def packed_sums(self, packets: DataFrame, width: int) -> DataFrame:
        """Like :meth:`sums`, but return one packet per shard, which is far cheaper to store and read."""

        def sum_shard(shard: pa.Table) -> pa.Table:
            unique_keys, totals = _aggregate_shard(shard, width)
            address = np.full(unique_keys.shape[1], shard["address"][0].as_py())
            return pa.table(_build_packets([address, *unique_keys, *totals], 1))

        shards = self._delivered(packets, self.shards).groupBy("address")
        return shards.applyInArrow(sum_shard, PACKET_SCHEMA)

    def ask(self, sender_id: int, keys: np.ndarray) -> pa.RecordBatch:
        """Build lookup request packets for a block's distinct keys."""
        fields = [self._shard_of(keys), *keys, np.full(keys.shape[1], sender_id)]
        return _build_packets(fields, self._strides(self.shards)[0], numbered=True)

    def answer(
        self, requests: DataFrame, lookup_df: DataFrame, width: int, values: int
    ) -> DataFrame:
        """Look up the requested keys and return response packets addressed to their senders.

        Each key gets its first ``values`` value fields, or zeros if it is not in ``lookup_df``.
        """

        def join_shard(request_packets: pa.Table, lookup_packets: pa.Table) -> pa.Table:
            if not request_packets.num_rows:
                return _ARROW_PACKET_SCHEMA.empty_table()
            request_keys, return_address = np.split(
                _unpack_all(request_packets)[1:], [width]
            )
            results = np.zeros((values, request_keys.shape[1]), np.int64)
            if lookup_packets.num_rows:
                lookup_keys, lookup_values = np.split(
                    _unpack_all(lookup_packets)[1:], [width]
                )
                unique_indices, inverse = distinct(
                    np.hstack([lookup_keys, request_keys])
                )
                values_by_key = np.zeros((values, len(unique_indices)), np.int64)
                values_by_key[:, inverse[: lookup_keys.shape[1]]] = lookup_values[
                    :values
                ]
                results = values_by_key.take(inverse[lookup_keys.shape[1] :], axis=1)
            return pa.table(
                _build_packets(
                    [*return_address, *results], self._strides(self.senders)[0]
                )
            )

        request_shards = self._delivered(requests, self.shards).groupBy("address")
        lookup_shards = self._delivered(
            self.send_table(lookup_df, width), self.shards
        ).groupBy("address")
        responses = request_shards.cogroup(lookup_shards).applyInArrow(
            join_shard, PACKET_SCHEMA
        )
        return self._delivered(responses, self.senders)

    def read_answers(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode the values of ``keys`` from the responses to :meth:`ask` for the same keys."""
        records = _unpack_all(responses)
        key_indices = _stable_argsort(self._shard_of(keys)).take(records[1])
        values = np.empty_like(records[2:])
        for row, response_values in zip(values, records[2:]):
            row[key_indices] = response_values
        return values.view(np.float64)

    def _shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Assign each key a shard by scaling the high bits of a multiplicative hash."""
        hashes = np.zeros(keys.shape[1], np.uint64)
        for key_field in keys:
            hashes += key_field.view(np.uint64)
            hashes *= GOLDEN_RATIO
        hashes >>= np.uint64(32)
        hashes *= np.uint64(self.shards)
        hashes >>= np.uint64(32)
        return hashes.view(np.int64)

    def _strides(self, num_addresses: int) -> list[int]:
        """Return the number of addresses per packet at each shuffle stage, ending with one."""
        strides = [1]
        while strides[0] * self.fanout < num_addresses:
            strides.insert(0, strides[0] * self.fanout)
        return strides

    def _delivered(self, packets: DataFrame, num_addresses: int) -> DataFrame:
        for stride in self._strides(num_addresses)[1:]:
            rebalanced = packets.hint("rebalance", "address").sortWithinPartitions(
                "address"
            )
            packets = rebalanced.mapInArrow(self._repacker(stride), PACKET_SCHEMA)
        return packets

    def _repacker(self, stride: int) -> Callable:
        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matrices = (
                unpack(data.as_py()) for batch in batches for data in batch["data"]
            )
            for records in _rebatch_matrices(matrices, self.batch_records):
                yield _build_packets(records, stride)

        return repack

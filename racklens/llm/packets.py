"""Shuffle integer matrices as compressed packets, far smaller than one Spark row per matrix column.

Each task hash-partitions the columns of a matrix and sends one packet to each partition. The
partition count is capped. If a partition would be too large for a task's memory, it is split into
shards after the shuffle. Spark sorts the shards, spilling to disk as needed, and the task
processes them one at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from racklens.llm.arrays import mix, run_bounds
from racklens.llm.tasks import Batches, map_batches, text_blocks

# Approximate maximum number of matrix columns a task holds in memory.
SHARD_ROWS = 1_000_000

# Cap on the partition count, unless `spark.sql.shuffle.partitions` is set higher.
MAX_PARTITIONS = 2048

# Packet kinds in the order a shard reads them, and the matrix rows used as each kind's partition key.
ENTRIES, QUERIES, SUMS = range(3)
_KEY_ROWS = {ENTRIES: slice(0, -1), QUERIES: slice(1, -1), SUMS: slice(0, 1)}

_LABELS = ("table", "shard", "kind", "height")
PACKET_SCHEMA = "table int, shard int, kind int, height int, packet binary"


class PacketGroup(NamedTuple):
    """Packets with the same labels, unpacked into a single matrix."""

    table: int
    shard: int
    kind: int
    matrix: np.ndarray


@dataclass(frozen=True)
class Exchange:
    """A shuffle into `n_partitions` partitions with `n_shards` shards each."""

    n_partitions: int
    n_shards: int

    @classmethod
    def holding(cls, spark: SparkSession, n_entries: int) -> "Exchange":
        """Create an exchange sized for `n_entries`, with at most about `SHARD_ROWS` per shard."""
        required_shards = max(1, ceil(n_entries / SHARD_ROWS))
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_partitions = max(shuffle_partitions, min(required_shards, MAX_PARTITIONS))
        return cls(n_partitions, ceil(required_shards / n_partitions))

    def pack(self, kind: int, matrix: np.ndarray, table: int = 0) -> pa.RecordBatch:
        """Pack a matrix into `PACKET_SCHEMA` rows. Different tables never share a shard."""
        return _pack_by_shard(
            table,
            kind,
            matrix,
            hash_columns(matrix[_KEY_ROWS[kind]]),
            self.n_partitions,
        )

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Shuffle and sort the packets so tasks can read them with `iter_shards`."""
        shuffled = packets.repartitionById(self.n_partitions, "shard")
        if self.n_shards > 1:
            shuffled = map_batches(shuffled, self._deal_again, PACKET_SCHEMA)
        return shuffled.sortWithinPartitions(*_LABELS)

    def _deal_again(self, batches: Batches) -> Batches:
        sort_keys = [(label, "ascending") for label in _LABELS]
        for table, _, kind, matrix in _iter_packet_groups(
            batch.sort_by(sort_keys) for batch in batches
        ):
            key_hashes = hash_columns(matrix[_KEY_ROWS[kind]])
            yield _pack_by_shard(
                table, kind, matrix, mix(key_hashes, key_hashes), self.n_shards
            )


def iter_shards(batches: Batches) -> Iterator[tuple[int, Iterator[PacketGroup]]]:
    """Yield the table index and packet groups of each shard in a task's partition."""
    shards = groupby(
        _iter_packet_groups(batches), lambda group: (group.table, group.shard)
    )
    return ((table, packet_groups) for (table, _), packet_groups in shards)


def hash_columns(matrix: np.ndarray) -> np.ndarray:
    """Return a hash of each matrix column."""
    return reduce(mix, matrix, np.ones(1, np.uint64))


def _pack_by_shard(
    table: int, kind: int, matrix: np.ndarray, key_hashes: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Compress one packet per shard, grouping bytes by significance since most high bytes are zero."""
    shard_ids = ((key_hashes >> 32) % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    byte_planes = (
        matrix.take(order, axis=1)[..., None].view(np.uint8).transpose(0, 2, 1)
    )
    bounds = run_bounds(shard_ids[order])
    compressor = zstandard.ZstdCompressor(level=1)
    packets = [
        compressor.compress(byte_planes[..., start:end].copy())
        for start, end in pairwise(bounds)
    ]
    labels = np.broadcast_arrays(
        table, shard_ids[order[bounds[:-1]]], kind, len(matrix)
    )
    columns = [
        *(label.astype(np.int32) for label in labels),
        pa.array(packets, pa.binary()),
    ]
    return pa.record_batch(columns, names=[*_LABELS, "packet"])


def _iter_packet_groups(batches: Batches) -> Iterator[PacketGroup]:
    for block in text_blocks(batches, "packet"):
        labels = np.array([block[label].to_numpy() for label in _LABELS], np.int64)
        for start, end in pairwise(run_bounds(hash_columns(labels)).tolist()):
            *group_key, height = labels[:, start].tolist()
            yield PacketGroup(*group_key, _unpack(block["packet"][start:end], height))


def _unpack(packets: pa.Array, height: int) -> np.ndarray:
    decompressed = map(zstandard.ZstdDecompressor().decompress, packets.to_pylist())
    byte_planes = np.dstack(
        [
            np.frombuffer(payload, np.uint8).reshape(height, 8, -1)
            for payload in decompressed
        ]
    )
    return np.stack(list(byte_planes.swapaxes(0, 1)), axis=-1).view(np.int64)[..., 0]

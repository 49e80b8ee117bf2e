"""Link 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into `m` partitions and assign thresholds of at least -1 that sum to the distance
minus `m - 1`. Two fingerprints within the distance then differ, in some partition, by at most its
threshold. Any such allocation finds every link, so each fingerprint uses its cheapest one: it can
skip a partition where it has many collisions and search a larger radius in another. See Qin et al.,
"GPH: Similarity Search in Hamming Space" (2018).
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from racklens.functions.union_find import find_component_roots
from racklens.llm.arrays import slice_by_budget, concat_ranges
from racklens.llm.linking import build_tiles
from racklens.llm.tasks import Batches, broadcast, map_batches, sum_vectors
from racklens.scratch import materialize

N_BITS = 64

# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 100

_HISTOGRAM_BITS = 16
_CANDIDATE_BATCH_SIZE = 1 << 20


class BitPartition:
    """A subset of the fingerprint bits, with candidate count estimates for any value of them.

    The estimates come from exact 16-bit histograms, which are assumed to be independent.
    """

    def __init__(
        self, bits: Sequence[int], histograms: Sequence[np.ndarray], max_distance: int
    ):
        self.bits = bits
        self.mask = np.uint64(sum(1 << bit for bit in bits))
        self._n_rows = max(histograms[0].sum(), 1)
        self._shares = [
            _sum_counts_by_distance(counts, max_distance) / self._n_rows
            for counts in histograms
        ]

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most `threshold` bits, starting with the zero mask."""
        subsets = (
            bits for n in range(threshold + 1) for bits in combinations(self.bits, n)
        )
        return np.array([sum(1 << bit for bit in bits) for bits in subsets], np.uint64)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate plus probe cost by threshold (rows, from -1) and fingerprint."""
        distances = range(len(self._shares[0]))
        counts = np.zeros((len(distances), len(fingerprints)))
        counts[0] = self._n_rows
        for bits, fractions in zip(batched(self.bits, _HISTOGRAM_BITS), self._shares):
            probs = fractions[:, _extract_bits(fingerprints, bits)]
            counts = np.array(
                [(counts[: d + 1] * probs[d::-1]).sum(axis=0) for d in distances]
            )
        n_probes = np.array(
            [[comb(len(self.bits), distance)] for distance in distances], float
        )
        return np.vstack(
            [
                np.zeros(len(fingerprints)),
                np.cumsum(counts + PROBE_COST * n_probes, axis=0),
            ]
        )


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the cheapest thresholds that find every link, by partition (rows) and fingerprint.

    A threshold `t` covers `t + 1` units, and the total must be the distance plus one. Dynamic
    programming tracks the minimum cost of covering each number of units with the partitions
    processed so far.
    """
    n_units, n_fingerprints = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [cost[: units + 1] + min_costs[units::-1] for units in range(n_units)]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(n_fingerprints, n_units - 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[remaining, np.arange(n_fingerprints)])
        remaining = remaining - allocated[-1]
    return np.array([remaining, *reversed(allocated)]) - 1


def choose_partition_count(n_rows: int, max_distance: int) -> int:
    """Return the cheapest bit partition count for `n_rows` uniformly distributed fingerprints."""

    def estimate_cost(n_partitions: int) -> float:
        width = N_BITS // n_partitions
        units = map(len, np.array_split(range(max_distance + 1), n_partitions))
        n_probes = sum(comb(width, distance) for n in units for distance in range(n))
        return n_probes * (PROBE_COST + n_rows / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(
    cooccurrences: np.ndarray, n_rows: int, n_partitions: int
) -> list[list[int]]:
    """Split the bits into evenly sized groups based on their co-occurrence counts.

    Each group starts from the most correlated bit and greedily adds the bits most correlated with
    the group. This concentrates skew in a few partitions, which the affected fingerprints can skip.
    """
    means = np.diag(cooccurrences) / max(n_rows, 1)
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    covariance = cooccurrences / max(n_rows, 1) - np.outer(means, means)
    abs_corr = np.abs(covariance) / np.outer(stddevs, stddevs)
    unassigned, groups = list(range(N_BITS)), []
    for size in map(len, np.array_split(unassigned, n_partitions)):
        group = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def plan_partitions(fingerprints: DataFrame, max_distance: int) -> list[BitPartition]:
    """Plan bit partitions from statistics over all the distinct fingerprints in `node`."""
    n_rows = fingerprints.count()
    cooccurrences = sum_vectors(
        fingerprints, N_BITS**2, _count_bit_cooccurrences
    ).reshape(N_BITS, N_BITS)
    groups = group_bits(
        cooccurrences, n_rows, choose_partition_count(n_rows, max_distance)
    )
    fields = [bits for group in groups for bits in batched(group, _HISTOGRAM_BITS)]
    counts = sum_vectors(
        fingerprints,
        len(fields) << _HISTOGRAM_BITS,
        partial(_compute_histograms, fields),
    )
    histograms = dict(zip(fields, counts.reshape(len(fields), -1)))
    return [
        BitPartition(
            group,
            list(map(histograms.get, batched(group, _HISTOGRAM_BITS))),
            max_distance,
        )
        for group in groups
    ]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 1024
) -> DataFrame:
    """Return edges `(a, b)` that span the linked components of the distinct fingerprints in `node`.

    Every candidate is verified, but each task emits only a spanning forest of the links it finds,
    so the output for a dense component grows linearly rather than quadratically with its size.
    """
    shared = broadcast(
        fingerprints.sparkSession, plan_partitions(fingerprints, max_distance)
    )
    schema = "bucket long, item long, is_member boolean, is_probe boolean"
    entries = map_batches(fingerprints, partial(_emit_bucket_entries, shared), schema)
    verify = partial(_verify_candidates, max_distance)
    return materialize(
        map_batches(build_tiles(entries, tile_rows), verify, "a long, b long")
    )


def _to_uint64(array: pa.Array) -> np.ndarray:
    return array.to_numpy().view(np.uint64)


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum((fingerprints >> bit & 1) << pos for pos, bit in enumerate(bits)).astype(
        np.int64
    )


def _count_bit_cooccurrences(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        bits = (
            _to_uint64(batch["node"])[:, None] >> np.arange(N_BITS, dtype=np.uint64) & 1
        )
        yield bits.T.astype(float) @ bits


def _compute_histograms(
    fields: Sequence[Sequence[int]], batches: Batches
) -> Iterator[np.ndarray]:
    for batch in batches:
        field_values = (
            _extract_bits(_to_uint64(batch["node"]), bits) for bits in fields
        )
        yield np.array(
            [
                np.bincount(values, minlength=1 << _HISTOGRAM_BITS)
                for values in field_values
            ]
        )


def _sum_counts_by_distance(counts: np.ndarray, max_distance: int) -> np.ndarray:
    """For each Hamming distance and value, sum the counts at exactly that distance from it."""
    sums = np.zeros((max_distance + 1, len(counts)))
    sums[0] = counts
    for bit in range(_HISTOGRAM_BITS):
        sums[1:] += sums[:-1, np.arange(len(counts)) ^ (1 << bit)]
    return sums


def _emit_bucket_entries(shared: Broadcast, batches: Batches) -> Batches:
    """Emit each fingerprint as a member of its own buckets and a probe of those it must search."""
    for batch in batches:
        fingerprints = _to_uint64(batch["node"])
        allocation = allocate_thresholds(
            [partition.costs(fingerprints) for partition in shared.value]
        )
        for partition, thresholds in zip(shared.value, allocation):
            for threshold in np.unique(thresholds).tolist():
                selected = fingerprints[thresholds == threshold]
                for flip_mask in partition.flips(max(threshold, 0)):
                    yield pa.record_batch(
                        {
                            "bucket": ((selected & partition.mask) ^ flip_mask).view(
                                np.int64
                            ),
                            "item": selected.view(np.int64),
                            "is_member": np.full(len(selected), flip_mask == 0),
                            "is_probe": np.full(len(selected), threshold >= 0),
                        }
                    )


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        members = _to_uint64(batch["members"].flatten())
        probes = _to_uint64(batch["probes"].flatten())
        sizes = batch["members"].value_lengths().to_numpy()
        tile_idx = batch["probes"].value_parent_indices().to_numpy()
        offsets = (np.cumsum(sizes) - sizes)[tile_idx]
        n_candidates = sizes[tile_idx]
        for chunk in slice_by_budget(n_candidates, _CANDIDATE_BATCH_SIZE):
            a = np.repeat(probes[chunk], n_candidates[chunk])
            b = members[concat_ranges(offsets[chunk], n_candidates[chunk])]
            # Each link is found in both directions, so keep only the one with a > b.
            is_linked = (np.bitwise_count(a ^ b) <= max_distance) & (a > b)
            nodes, pairs = np.unique([a[is_linked], b[is_linked]], return_inverse=True)
            roots = nodes[find_component_roots(len(nodes), pairs.reshape(2, -1))]
            edges = np.array([nodes, roots]).view(np.int64)[:, nodes != roots]
            yield pa.record_batch({"a": edges[0], "b": edges[1]})

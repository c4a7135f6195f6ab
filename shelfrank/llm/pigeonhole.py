"""Exact Hamming-distance self-join of 64-bit fingerprints using the general pigeonhole principle.

Based on Qin, Wang, Xiao, Wang, Lin and Ishikawa, "GPH: Similarity Search in Hamming Space" (2018). If the bits are
split into m partitions with thresholds t_i >= -1 that sum to d - m + 1, two fingerprints within distance d are within
t_i in some partition i. Each fingerprint uses the thresholds that minimize its estimated candidate count, where -1
skips a partition, and probes the buckets within those distances.

Near-duplicates can create hot buckets in all partitions at once. A hot bucket is split by applying the same principle
to the remaining bits. This replicates its rows a fixed number of times and leaves at most twelve bits unconstrained at
distance 2, so a bucket of distinct fingerprints stays small regardless of the number of near-duplicates.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.hashing import bucket_index, mix64
from shelfrank.llm.tasks import (
    aggregate_to_array,
    coalesce_small_splits,
    slice_by_weight,
)
from shelfrank.operators.arrays import split_batches
from shelfrank.plans.limits import GROUP_ROWS

_FINGERPRINT_BITS = 64
_MAX_DISTANCE = 6
# Maximum probe distance per partition, since the probe count multiplies with each extra bit.
_MAX_THRESHOLD = 2
# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 16
# Bucket sizes are estimated from a hashed histogram with 2^18 cells.
_HISTOGRAM_BITS = 18
# Number of blocks that the bits outside a hot bucket's partition are split into.
_SPLIT_BLOCKS = 8
_FINGERPRINT_BATCH_SIZE = 2048
_CANDIDATE_BATCH_SIZE = 1 << 20


def find_hamming_edges(
    fingerprints: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Return edges (``low``, ``high``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` is a materialized table of ``count`` distinct values in the ``fingerprint`` column. Every pair
    within the distance is found, but each task emits only a spanning forest of its pairs.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {_MAX_DISTANCE}")
    cooccurrence = _bit_cooccurrence(fingerprints) / max(count, 1)
    bit_groups = group_correlated_bits(
        cooccurrence, _choose_partition_count(count, max_distance)
    )
    partitions = [Partition.of(bits, max_distance) for bits in bit_groups]
    hot_bucket_threshold = GROUP_ROWS.of(fingerprints.sparkSession)
    router = BucketRouter(
        partitions,
        _excess_histogram(fingerprints, partitions),
        count,
        max_distance,
        hot_bucket_threshold,
    )

    def route_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _FINGERPRINT_BATCH_SIZE):
            yield from router.rows(_fingerprints_to_numpy(batch))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            for low, high in _find_close_pairs(batch, max_distance):
                yield pa.record_batch(
                    list(_spanning_forest(low, high)), ["low", "high"]
                )

    routed = fingerprints.select("fingerprint").mapInArrow(
        route_to_buckets, "bucket bigint, fingerprint bigint, probes boolean"
    )
    return (
        routed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(verify_candidates, "low bigint, high bigint")
    )


def group_correlated_bits(
    cooccurrence: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Greedily split the bits into equal-sized groups, each built from the most correlated unassigned bits.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits set. Correlated bits reduce a partition's
    selectivity; grouping them in one partition keeps the others selective, and a threshold of -1 can skip it.
    """
    bit_means = np.diag(cooccurrence)
    std_products = np.sqrt(
        np.outer(bit_means * (1 - bit_means), bit_means * (1 - bit_means))
    )
    both_constant = np.outer(bit_means % 1 == 0, bit_means % 1 == 0).astype(float)
    correlation = np.divide(
        np.abs(cooccurrence - np.outer(bit_means, bit_means)),
        std_products,
        out=both_constant,
        where=std_products > 0,
    )
    unassigned = list(range(_FINGERPRINT_BITS))
    groups = []
    for remaining in range(num_partitions, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining):
            group.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Find the minimum-cost thresholds for each fingerprint by dynamic programming over the partitions.

    ``costs[p, t + 1, f]`` is the cost of threshold t in partition p for fingerprint f. The result has one row per
    partition, and each column sums to ``max_distance - partitions + 1``.
    """
    num_partitions, num_choices, count = costs.shape
    total_units = max_distance + 1
    # min_cost[u] is the minimum cost of allocating u units to the partitions so far, where threshold t uses t + 1.
    min_cost = np.full((total_units + 1, count), np.inf)
    min_cost[0] = 0
    backpointers = []
    for cost in costs:
        candidate_costs = np.full((num_choices, total_units + 1, count), np.inf)
        for units in range(num_choices):
            candidate_costs[units, units:] = (
                min_cost[: total_units + 1 - units] + cost[units]
            )
        backpointers.append(candidate_costs.argmin(axis=0))
        min_cost = candidate_costs.min(axis=0)

    thresholds = np.empty((num_partitions, count), np.int64)
    remaining = np.full(count, total_units)
    for partition in reversed(range(num_partitions)):
        units = backpointers[partition][remaining, np.arange(count)]
        thresholds[partition], remaining = units - 1, remaining - units
    return thresholds


@dataclass(frozen=True)
class Partition:
    """A subset of the fingerprint bits, represented as bitmasks."""

    mask: np.uint64
    flips: (
        np.ndarray
    )  # XOR masks for every combination of these bits up to the maximum probe distance
    splits: (
        np.ndarray
    )  # wider masks for hot buckets; any close pair in the same bucket matches on at least one

    @classmethod
    def of(cls, bits: Sequence[int], max_distance: int) -> "Partition":
        """Build the masks for the given bit positions."""
        distances = range(min(max_distance, _MAX_THRESHOLD) + 1)
        flips = [
            _to_bitmask(flipped)
            for distance in distances
            for flipped in combinations(bits, distance)
        ]
        other_bits = [bit for bit in range(_FINGERPRINT_BITS) if bit not in bits]
        blocks = [
            _to_bitmask(other_bits[block::_SPLIT_BLOCKS])
            for block in range(_SPLIT_BLOCKS)
        ]
        splits = {
            2**_FINGERPRINT_BITS - 1 - sum(ignored)
            for ignored in combinations(blocks, max_distance)
        }
        return cls(
            np.uint64(_to_bitmask(bits)),
            np.array(flips, np.uint64),
            np.array(sorted(splits), np.uint64),
        )

    def cell(self, values: np.ndarray) -> np.ndarray:
        """Return the histogram cell index of each fingerprint's bucket."""
        return bucket_index(_hash_to_bucket(values, self.mask), _HISTOGRAM_BITS)


@dataclass(frozen=True)
class BucketRouter:
    """Assigns each fingerprint the buckets it is indexed in and the buckets it probes."""

    partitions: list[Partition]
    excess: (
        np.ndarray
    )  # per histogram cell, the fingerprint count above what is expected by chance
    count: int
    max_distance: int
    crowd: int

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Return each fingerprint's thresholds, one row per partition."""
        costs = []
        for partition in self.partitions:
            expected_bucket_size = self.count / 2.0 ** int(partition.mask).bit_count()
            probe_costs = (
                _PROBE_COST
                + expected_bucket_size
                + self.excess[partition.cell(partition.flips[:, None] ^ values)]
            )
            distances = np.bitwise_count(partition.flips).astype(np.int64)
            costs.append(
                [
                    probe_costs[distances <= threshold].sum(axis=0)
                    for threshold in range(-1, distances.max() + 1)
                ]
            )
        return allocate_thresholds(np.array(costs), self.max_distance)

    def rows(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the index entries and probes for the given fingerprints."""
        for partition, thresholds in zip(self.partitions, self.thresholds(values)):
            flip_idx, value_idx = np.nonzero(
                np.bitwise_count(partition.flips)[:, None] <= thresholds
            )
            yield self._addressed(partition, values, values, probes=False)
            yield self._addressed(
                partition,
                values[value_idx],
                values[value_idx] ^ partition.flips[flip_idx],
                probes=True,
            )

    def _addressed(
        self, partition: Partition, values: np.ndarray, keys: np.ndarray, probes: bool
    ) -> pa.RecordBatch:
        is_hot = self.excess[partition.cell(keys)] > self.crowd
        buckets = np.append(
            _hash_to_bucket(keys[~is_hot], partition.mask),
            _hash_to_bucket(keys[is_hot, None], partition.splits),
        )
        fingerprints = np.append(
            values[~is_hot], np.repeat(values[is_hot], len(partition.splits))
        )
        columns = [
            buckets.view(np.int64),
            fingerprints.view(np.int64),
            np.full(len(buckets), probes),
        ]
        return pa.record_batch(columns, ["bucket", "fingerprint", "probes"])


def _to_bitmask(bits: Iterable[int]) -> int:
    return sum(1 << bit for bit in bits)


def _hash_to_bucket(values: np.ndarray, masks: np.ndarray | np.uint64) -> np.ndarray:
    return mix64(mix64(values & masks) + masks)


def _fingerprints_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _choose_partition_count(count: int, max_distance: int) -> int:
    """Return the cheapest partition count for ``count`` random fingerprints. The choice only affects performance."""

    def estimate_cost(num_partitions: int) -> float:
        bit_width = _FINGERPRINT_BITS // num_partitions
        allocation = [
            len(range(partition, max_distance + 1, num_partitions))
            for partition in range(num_partitions)
        ]
        probes = sum(
            math.comb(bit_width, distance)
            for units in allocation
            for distance in range(units)
        )
        return num_partitions * _PROBE_COST + probes * (
            _PROBE_COST + count / 2**bit_width
        )

    return min(
        range(math.ceil((max_distance + 1) / (_MAX_THRESHOLD + 1)), max_distance + 2),
        key=estimate_cost,
    )


def _bit_cooccurrence(fingerprints: DataFrame) -> np.ndarray:
    def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = (
            (
                _fingerprints_to_numpy(batch)[:, None]
                >> np.arange(_FINGERPRINT_BITS, dtype=np.uint64)
            )
            & 1
        ).astype(np.float64)
        counts += bits.T @ bits

    return aggregate_to_array(
        coalesce_small_splits(fingerprints).select("fingerprint"),
        accumulate,
        (_FINGERPRINT_BITS, _FINGERPRINT_BITS),
        np.float64,
    )


def _excess_histogram(
    fingerprints: DataFrame, partitions: list[Partition]
) -> np.ndarray:
    def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for partition in partitions:
            np.add.at(counts, partition.cell(_fingerprints_to_numpy(batch)), 1)

    counts = aggregate_to_array(
        coalesce_small_splits(fingerprints).select("fingerprint"),
        accumulate,
        (1 << _HISTOGRAM_BITS,),
    )
    # Many buckets hash to the same cell. A count far above the median is attributed to a single large bucket.
    median = np.median(counts)
    return np.maximum(
        counts - median - 6 * np.median(np.abs(counts - median)), 0
    ).astype(np.float32)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by bucket so that no bucket spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        buckets = combined["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield combined.slice(0, last_bucket_start)
        pending = [combined.slice(last_bucket_start)]
    yield from pending


def _find_close_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verify each probe against its bucket's entries. Both sides find a pair, so only the lower value emits it."""
    buckets = batch["bucket"].to_numpy()
    values = batch["fingerprint"].to_numpy()
    is_probe = batch["probes"].to_numpy(zero_copy_only=False)
    probes = values[is_probe]
    entries = values[~is_probe]
    bucket_starts = np.searchsorted(buckets[~is_probe], buckets[is_probe])
    bucket_sizes = (
        np.searchsorted(buckets[~is_probe], buckets[is_probe], side="right")
        - bucket_starts
    )
    for chunk in slice_by_weight(bucket_sizes, _CANDIDATE_BATCH_SIZE):
        low = np.repeat(probes[chunk], bucket_sizes[chunk])
        offsets = bucket_starts[chunk] - (
            np.cumsum(bucket_sizes[chunk]) - bucket_sizes[chunk]
        )
        high = entries[np.repeat(offsets, bucket_sizes[chunk]) + np.arange(len(low))]
        is_match = (low < high) & (
            np.bitwise_count((low ^ high).view(np.uint64)) <= max_distance
        )
        yield low[is_match], high[is_match]


def _spanning_forest(
    low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the pairs to one edge from each connected component's minimum value to each of its other values."""
    values, endpoints = np.unique(np.stack([low, high]), return_inverse=True)
    parent = np.arange(len(values))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        roots = parent[endpoints]
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    is_child = parent != np.arange(len(values))
    return values[parent[is_child]], values[is_child]

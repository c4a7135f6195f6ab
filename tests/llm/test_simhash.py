"""Test SimHash fingerprints and connected components against brute force, and unit-test the pigeonhole search."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfrank.llm import queries
from shelfrank.llm.pigeonhole import (
    Partition,
    BucketRouter,
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from shelfrank.llm.simhash import drop_near_duplicates, find_near_duplicates
from shelfrank.plans import limits
from tests.llm.corpus import make_edge_case_rows, split_words
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings


def reference_fingerprint(text):
    words = split_words((text or "").encode().lower().decode())
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def reference_groups(fingerprints, distance=2):
    edges = [
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]
    return find_connected_components(fingerprints, edges)


def reference_components(docs):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in docs]
    groups = reference_groups([fingerprint for _, fingerprint in rows])
    rows_with_id = [row for row in rows if row[0] is not None]
    return [
        (
            *row,
            min(
                (i for i, other in rows_with_id if other in groups[row[1]]),
                default=None,
            ),
        )
        for row in rows
    ]


def make_near_duplicates(count, seed=0):
    """Generate distinct fingerprints a few bits from a random center; about half differ only in the low 20 bits."""
    rng = random.Random(seed)
    center = rng.getrandbits(64)
    bit_flips = (
        rng.sample(range(rng.choice([20, 64])), rng.randrange(7)) for _ in range(count)
    )
    return {center ^ sum(1 << bit for bit in bits) for bits in bit_flips}


def test_sample_components_match_brute_force(spark, sample_dir, sample_docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in reference_components(sample_docs)
    ]
    assert_same_rows(queries.simhash_components(spark, sample_dir), expected)


@pytest.mark.parametrize("plans", [{}, LARGE_DATA_CONF], ids=["small", "huge"])
def test_deduplication_keeps_one_edge_case_row_per_component(spark, odd_docs, plans):
    expected = reference_components(make_edge_case_rows())
    with settings(spark, plans):
        actual = find_near_duplicates(odd_docs).collect()
        deduplicated = drop_near_duplicates(odd_docs).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, min_id)
            for doc_id, fingerprint, min_id in actual
        ],
        expected,
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        {fingerprint: min_id for _, fingerprint, min_id in expected}.values()
    )
    assert set(deduplicated) <= set(odd_docs.collect())


def test_deduplication_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize(
    ("distance", "claimed", "crowd"),
    [(0, 0, 4), (2, 0, 512), (2, 0, 4), (2, 10**10, 4), (4, 0, 30)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, claimed, crowd
):
    rng = random.Random(1)
    fingerprints = make_near_duplicates(1200) | {
        rng.getrandbits(64) for _ in range(300)
    }
    fingerprints = fingerprints.union(
        *(make_near_duplicates(6, seed) for seed in range(1, 80))
    )
    df = spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
        )
    )
    with settings(
        spark,
        {
            limits.GROUP_ROWS.setting: crowd,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 1000,
        },
    ):
        edges = [
            (a % 2**64, b % 2**64)
            for a, b in find_hamming_edges(
                df, claimed or len(fingerprints), distance
            ).collect()
        ]
    assert set(find_connected_components(fingerprints, edges).values()) == set(
        reference_groups(fingerprints, distance).values()
    )


def test_threshold_allocation_minimizes_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((3, 4, 200)).cumsum(axis=1)
    feasible = [
        choice
        for choice in itertools.product(range(-1, 3), repeat=3)
        if sum(choice) == 3 - 3 + 1
    ]
    total_costs = [
        sum(costs[part, threshold + 1] for part, threshold in enumerate(choice))
        for choice in feasible
    ]
    assert allocate_thresholds(costs, 3).T.tolist() == [
        list(feasible[best]) for best in np.argmin(total_costs, axis=0)
    ]


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(2000, 64))
    bits[:, 3::5] = bits[:, [3]]
    groups = group_correlated_bits(bits.T @ bits / len(bits), 3)
    assert sorted(itertools.chain(*groups)) == list(range(64))
    assert set(range(3, 64, 5)) <= set(groups[0])


def make_router(fingerprints):
    partitions = [
        Partition.of(range(start, end), 2)
        for start, end in itertools.pairwise((0, 21, 42, 64))
    ]
    counts = np.bincount(
        np.concatenate([part.cell(fingerprints) for part in partitions]),
        minlength=1 << 18,
    )
    return BucketRouter(partitions, counts, len(fingerprints), 2, crowd=100)


def test_partition_with_constant_bits_is_skipped():
    fingerprints = (
        np.random.default_rng(0).integers(2**43, size=3000, dtype=np.uint64) << 21
    )
    thresholds = make_router(fingerprints).thresholds(fingerprints)
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_large_near_duplicate_cluster_is_split_into_small_buckets():
    fingerprints = np.array(list(make_near_duplicates(20_000)), np.uint64)
    rows = pa.Table.from_batches(
        make_router(fingerprints).rows(fingerprints)
    ).to_pandas()
    assert np.unique(fingerprints >> 42, return_counts=True)[1].max() > 5000
    assert rows[~rows["probes"]]["bucket"].value_counts().max() < 300

"""Bloom filter cascade: exact set membership for all keys of a known universe, in a few bytes per member key.

Based on Larisch et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers" (2017). The first
level holds the member keys. The second holds the first level's false positives within the universe, the third the
members that pass the second, and so on until none remain. A key is a member if it passes an odd number of levels.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfrank.llm.hashing import mix64
from shelfrank.llm.tasks import aggregate_to_array, coalesce_small_splits
from shelfrank.operators.arrays import to_list_array
from shelfrank.plans.limits import ConfigLimit
from shelfrank.plans.workspace import materialize_with_metrics, short_lived_steps

# Enough for on the order of 100 million member keys. The size grows only logarithmically with the universe.
MAX_CASCADE_BYTES = ConfigLimit("spark.shelfrank.cascadeBytes", 256 << 20)
# A false positive rate of 1/2 would save a bit or two per key, but need four times as many levels and Spark jobs.
_LATER_LEVEL_ERROR_RATE = 1 / 16

# A level's bit array (as 64-bit words) and its number of hash functions.
BloomLevel = tuple[np.ndarray, int]


class CascadeTooLarge(ValueError):
    """Raised before building a level that would make the cascade exceed ``MAX_CASCADE_BYTES``."""


@dataclass(frozen=True)
class BloomCascade:
    """Membership filter that is exact for its members and its universe. Other keys may be false positives."""

    levels: list[BloomLevel]

    @classmethod
    @short_lived_steps()
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> "BloomCascade":
        """Build a cascade from two DataFrames with a string ``key`` column. Duplicates are allowed; nulls are ignored.

        The universe is scanned but never shuffled: only keys that pass the first level are shuffled and materialized.
        """
        included_df, metrics = materialize_with_metrics(
            members_df.select("key").dropna().distinct()
        )
        excluded_df = universe_df.select("key").dropna()
        error_rate = min(
            metrics["rows"] / (math.sqrt(2) * max(excluded_df.count(), 1)),
            _LATER_LEVEL_ERROR_RATE,
        )
        levels: list[BloomLevel] = []
        while metrics["rows"]:
            remaining_bytes = MAX_CASCADE_BYTES.of(members_df.sparkSession) - sum(
                words.nbytes for words, _ in levels
            )
            levels.append(
                _build_level(
                    included_df,
                    metrics["rows"],
                    error_rate,
                    len(levels),
                    remaining_bytes,
                )
            )
            false_positives_df = (
                _filter_by_level(excluded_df, levels[-1], len(levels) - 1)
                .distinct()
                .subtract(included_df)
            )
            excluded_df, (included_df, metrics), error_rate = (
                included_df,
                materialize_with_metrics(false_positives_df),
                _LATER_LEVEL_ERROR_RATE,
            )
        return cls(levels)

    def members(self, spark: SparkSession, keys: Column) -> Column:
        """Filter an array column down to the member keys. The arrays must not contain nulls."""
        broadcast_levels = spark.sparkContext.broadcast(self.levels)

        def filter_members(key_lists: pa.Array) -> pa.Array:
            flat_keys = key_lists.flatten()
            is_member = _count_passed_levels(flat_keys, broadcast_levels.value) % 2 == 1
            parent_indices = pc.list_parent_indices(key_lists).to_numpy()[is_member]
            return to_list_array(
                flat_keys.filter(is_member),
                np.bincount(parent_indices, minlength=len(key_lists)),
            )

        return arrow_udf(filter_members, "array<string>")(keys)


def _build_level(
    keys_df: DataFrame, count: int, error_rate: float, depth: int, remaining_bytes: int
) -> BloomLevel:
    hash_count = math.ceil(-math.log2(error_rate))
    word_count = math.ceil(count * hash_count / math.log(2) / 64)
    if 8 * word_count > remaining_bytes:
        raise CascadeTooLarge(
            f"a level needs {8 * word_count} bytes, and {MAX_CASCADE_BYTES.setting} leaves {remaining_bytes}"
        )

    def add_batch(words: np.ndarray, batch: pa.RecordBatch) -> None:
        digests = _hash_keys(batch["key"])
        for hash_index in range(hash_count):
            np.bitwise_or.at(
                words, *_bit_positions(digests, depth, hash_index, word_count)
            )

    return (
        aggregate_to_array(
            coalesce_small_splits(keys_df),
            add_batch,
            (word_count,),
            np.uint64,
            np.bitwise_or,
        ),
        hash_count,
    )


def _filter_by_level(keys_df: DataFrame, level: BloomLevel, depth: int) -> DataFrame:
    broadcast_levels = keys_df.sparkSession.sparkContext.broadcast([level])

    def might_contain(batch: pa.Array) -> pa.Array:
        return pa.array(_count_passed_levels(batch, broadcast_levels.value, depth) > 0)

    return keys_df.filter(arrow_udf(might_contain, "boolean")("key"))


def _count_passed_levels(
    keys: pa.Array, levels: list[BloomLevel], first_depth: int = 0
) -> np.ndarray:
    """Count the levels that each key passes before it is first rejected."""
    encoded_keys = keys.dictionary_encode()
    digests = _hash_keys(encoded_keys.dictionary)
    pass_counts = np.zeros(len(digests), np.int64)
    active_indices = np.arange(len(digests))
    for depth, (words, hash_count) in enumerate(levels, first_depth):
        for hash_index in range(hash_count):
            word_indices, bit_masks = _bit_positions(
                digests[active_indices], depth, hash_index, len(words)
            )
            active_indices = active_indices[words[word_indices] & bit_masks > 0]
        pass_counts[active_indices] += 1
    return pass_counts[encoded_keys.indices.to_numpy()]


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Hash each key to 128 bits, so that collisions are negligible even among trillions of keys."""
    digest_bytes = b"".join(
        map(xxhash.xxh3_128_digest, keys.cast(pa.binary()).to_numpy(False))
    )
    return np.frombuffer(digest_bytes, "<u8").reshape(-1, 2)


def _bit_positions(
    digests: np.ndarray, depth: int, hash_index: int, word_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask for one hash function of one level."""
    hashes = mix64(
        digests[:, 0] ^ mix64(digests[:, 1] + np.uint64((depth << 32) + hash_index))
    )
    return (hashes >> 6) % word_count, np.uint64(1) << (hashes & 63)

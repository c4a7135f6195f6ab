"""Approximate similarity search. Each method calibrates its pruning threshold on a sample to meet a target recall."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    percentile,
    pmod,
    sequence,
    stack,
    struct,
    try_divide,
    xxhash64,
)

from shelfrank.operators.arrays import (
    to_unit_vectors,
    row_norms,
    split_batches,
    to_matrix,
)
from shelfrank.operators.search.block import MATCHES_SCHEMA, TargetBlock, MatchRule
from shelfrank.operators.search.cells import CellIndex
from shelfrank.operators.search.exact import find_matches
from shelfrank.plans.limits import VECTOR_BLOCK_ROWS, get_shuffle_partitions
from shelfrank.plans.parcels import hash_to_block, cogroup_packed_blocks
from shelfrank.plans.ranking import top_n_per_group
from shelfrank.plans.shaping import repartition_by_key
from shelfrank.plans.workspace import materialize

_QUERY_SAMPLE_SIZE = 512
_TARGET_BATCH_SIZE = 2048
_ROUNDING_TOLERANCE = 1e-9
_CALIBRATION_VECTORS = 2048
_CLOSE_COSINE = 0.9
_CLOSE_RECALL = 0.999
_ESTIMATION_GROUP_SIZE = 1024
_TASKS_PER_CORE = 2
_MIN_LANE_ROWS = 1024


def find_matches_approx(
    queries: DataFrame, targets: DataFrame, rule: MatchRule, recall: float = 0.97
) -> DataFrame:
    """Approximate ``find_matches`` for dot products by searching only the result of ``shortlist_targets``.

    Finds about ``recall`` of the exact matches. The few queries with no match on the shortlist fall back to an exact
    search, so no query is dropped from the result.
    """
    matches = materialize(
        find_matches(queries, shortlist_targets(queries, targets, rule, recall), rule)
    )
    return matches.unionByName(
        find_matches(queries.join(matches, "id", "left_anti"), targets, rule)
    )


def shortlist_targets(
    queries: DataFrame, targets: DataFrame, rule: MatchRule, recall: float
) -> DataFrame:
    """Return the targets that score above or close to the top-k cutoff of any query in a random sample.

    The highest dot products concentrate on a few targets, increasingly so as the number of targets grows. The margin
    threshold is a leave-one-out estimate: the margins that one sampled query's matches achieve on the other sampled
    queries predict the margins for an unseen query's matches.
    """
    query_sample = to_matrix(
        queries.orderBy(xxhash64("id"), "id")
        .limit(_QUERY_SAMPLE_SIZE)
        .toArrow()["features"]
    )
    if not len(query_sample):
        return targets
    directions = to_unit_vectors(query_sample)
    cutoffs = np.maximum(
        _sample_cutoff_scores(directions, targets, rule.limit),
        rule.floor / row_norms(query_sample),
    )

    def add_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _TARGET_BATCH_SIZE):
            margins = to_matrix(chunk["features"]) @ directions.T - cutoffs
            hit_counts = np.count_nonzero(margins >= -_ROUNDING_TOLERANCE, axis=1)
            top_two = np.partition(margins, max(len(cutoffs) - 2, 0), axis=1)[:, -2:]
            stats = {
                "picks": hit_counts,
                "best": top_two[:, -1],
                "next_best": top_two[:, 0],
            }
            yield pa.record_batch(
                {"id": chunk["id"], "features": chunk["features"], **stats}
            )

    schema = (
        "id bigint, features array<double>, picks bigint, best double, next_best double"
    )
    scored = materialize(targets.mapInArrow(add_margins, schema))
    # Targets with identical vectors tie, but at most ``limit`` of them can match a query.
    matched = top_n_per_group(
        scored.filter(col("picks") > 0), ["features"], ["id"], rule.limit
    )
    (min_margin,) = matched.agg(
        percentile("next_best", 1 - recall, col("picks"))
    ).first()
    return scored.filter(
        col("best") >= (min_margin or 0.0) - _ROUNDING_TOLERANCE
    ).select("id", "features")


def _sample_cutoff_scores(
    query_sample: np.ndarray, targets: DataFrame, limit: int
) -> np.ndarray:
    """Return the ``limit``-th highest score of each sampled query, or -inf if there are too few targets."""

    def get_partition_top_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_scores = np.full((len(query_sample), limit), -np.inf)
        for chunk in split_batches(batches, _TARGET_BATCH_SIZE):
            top_scores = np.partition(
                np.hstack([top_scores, query_sample @ to_matrix(chunk["features"]).T]),
                -limit,
                axis=1,
            )[:, -limit:]
        yield pa.record_batch(
            {
                "query": np.repeat(np.arange(len(query_sample)), limit),
                "score": top_scores.ravel(),
            }
        )

    candidates = targets.mapInArrow(
        get_partition_top_scores, "query bigint, score double"
    )
    ranked = top_n_per_group(candidates, ["query"], [desc("score")], limit)
    cutoffs = dict(
        ranked.filter(col("list_rank") == limit).select("query", "score").collect()
    )
    return np.array([cutoffs.get(query, -np.inf) for query in range(len(query_sample))])


def find_pairs_approx(
    vectors: DataFrame, floor: float, recall: float = 0.96
) -> DataFrame:
    """Return about ``recall`` of the pairs with cosine similarity above ``floor``, in both directions.

    Nearly all highly similar pairs are found. Each vector probes only the cells with a nearby centroid, using a
    similarity threshold calibrated on the exact pairs of a sample.
    """
    rule = MatchRule(cosine=True, floor=floor, limit=None, one_way=True)
    count = vectors.count()
    if count:
        index = CellIndex.of(vectors, count, math.isqrt(count), by_length=False)
        (band,) = index.bands
        probe_threshold = _calibrate_probe_threshold(
            index.sample, band.centers, floor, recall
        )
        matches = _match_nearby_cells(index, count, probe_threshold, rule)
    else:
        matches = find_matches(vectors, vectors, rule)
    # Only the lower id emits a pair, so there are no duplicates and adding the reverse direction needs no shuffle.
    pairs = matches.select("id", explode("matches").alias("match"))
    both_directions = stack(lit(2), "id", "match.id", "match.id", "id").alias(
        "id", "other_id"
    )
    return pairs.select(both_directions, "match.score")


def _match_nearby_cells(
    index: CellIndex, count: int, probe_threshold: float, rule: MatchRule
) -> DataFrame:
    """Return partial match lists for each indexed vector from its own cell and nearby cells.

    A cell is nearby if the cosine similarity of its centroid to the vector is at least ``probe_threshold``.

    Each task holds one bounded shard of all cells in memory and streams one lane (query partition) against it. Cells
    are selected inside the task, so a vector is shuffled once per task regardless of how many cells it probes.
    """
    spark, (band,) = index.members.sparkSession, index.bands
    num_cores = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    num_lanes = min(
        math.ceil(math.sqrt(_TASKS_PER_CORE * num_cores)),
        math.ceil(count / _MIN_LANE_ROWS),
    )
    num_shards = max(num_lanes, math.ceil(count / VECTOR_BLOCK_ROWS.of(spark)))
    shard = hash_to_block(xxhash64("id"), num_shards)
    lane = hash_to_block(xxhash64("id"), num_lanes)
    build_side = index.members.withColumn(
        "blocks", sequence(shard * num_lanes, (shard + 1) * num_lanes - 1)
    )
    stream_side = index.members.withColumn(
        "blocks", sequence(lane, lit(num_shards * num_lanes - 1), lit(num_lanes))
    )

    def match_shard(
        targets: pa.Table, query_chunks: Iterator[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        ids = targets["id"].to_numpy()
        vectors = to_matrix(targets["features"])
        cell_indices = np.searchsorted(band.numbers, targets["cell"].to_numpy())
        blocks = {
            cell_idx: TargetBlock(
                ids[cell_indices == cell_idx], vectors[cell_indices == cell_idx], rule
            )
            for cell_idx in np.unique(cell_indices)
        }
        for chunk in query_chunks:
            directions = to_unit_vectors(to_matrix(chunk["features"]))
            own_centroids = band.centers[
                np.searchsorted(band.numbers, chunk["cell"].to_numpy())
            ]
            min_cosines = (
                np.minimum(probe_threshold, (directions * own_centroids).sum(axis=1))
                - _ROUNDING_TOLERANCE
            )
            queries = chunk.append_column(
                "bar", pa.repeat(float(rule.floor), len(chunk))
            )
            for cell_idx, block in blocks.items():
                for batch in filter(
                    len,
                    queries.filter(
                        directions @ band.centers[cell_idx] >= min_cosines
                    ).to_batches(),
                ):
                    yield from block.match(batch)

    return cogroup_packed_blocks(
        build_side, stream_side, num_shards * num_lanes, match_shard, MATCHES_SCHEMA
    )


def _calibrate_probe_threshold(
    sample: np.ndarray, centroids: np.ndarray, floor: float, recall: float
) -> float:
    directions = sample[
        np.sort(
            np.random.default_rng(0).permutation(len(sample))[:_CALIBRATION_VECTORS]
        )
    ]
    cosines = directions @ directions.T
    query_idx, target_idx = np.nonzero(np.triu(cosines > floor, k=1))
    if not len(query_idx):
        return -1.0
    centroid_cosines = directions @ centroids.T
    pair_thresholds = centroid_cosines[
        query_idx, centroid_cosines.argmax(axis=1)[target_idx]
    ]
    threshold = np.quantile(pair_thresholds, 1 - recall, method="lower")
    close_thresholds = pair_thresholds[cosines[query_idx, target_idx] > _CLOSE_COSINE]
    return float(
        min(threshold, np.quantile(close_thresholds, 1 - _CLOSE_RECALL, method="lower"))
        if len(close_thresholds)
        else threshold
    )


def estimate_pair_counts(vectors: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Return, per ``floor``, the vector count and the estimated number of ordered pairs with a cosine above it.

    Vectors are hashed into groups of roughly fixed size, and the fraction of similar pairs within the groups is
    extrapolated to the full dataset. This runs in linear time and uses every vector.
    """
    count = vectors.count()
    group_id = pmod(xxhash64("id"), max(1, math.ceil(count / _ESTIMATION_GROUP_SIZE)))

    def count_similar_pairs(group: pa.Table) -> pa.Table:
        directions = to_unit_vectors(to_matrix(group["features"]))
        cosines = directions @ directions.T
        np.fill_diagonal(cosines, -np.inf)
        pair_counts = [int(np.count_nonzero(cosines > floor)) for floor in floors]
        return pa.table(
            {"tried": [len(group) * (len(group) - 1)], "above": [pair_counts]}
        )

    groups = repartition_by_key(
        vectors.withColumn("group", group_id), "group", row_count=count
    ).groupBy("group")
    group_counts = groups.applyInArrow(
        count_similar_pairs, "tried bigint, above array<bigint>"
    )
    estimates = [
        struct(
            lit(floor).alias("floor"),
            try_divide(F.sum(col("above")[i]), F.sum("tried")).alias("share"),
        )
        for i, floor in enumerate(floors)
    ]
    approx_pairs = F.round(coalesce("share", lit(0.0)) * (count * (count - 1))).cast(
        "bigint"
    )
    fractions = group_counts.agg(array(*estimates).alias("estimates")).select(
        inline("estimates")
    )
    return fractions.select(
        "floor",
        lit(count).cast("bigint").alias("n_vectors"),
        approx_pairs.alias("approx_pairs"),
    )

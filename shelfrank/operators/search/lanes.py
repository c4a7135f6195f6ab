"""Search without a limit, assembling each match list in the task that computes it.

These lists are far larger than the input vectors, so matches are never shuffled. Each task holds one bounded query
partition (a *lane*) in memory and streams the targets against it in chunks. Any data Spark spills while sorting the
partial lists is released when the task ends.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, sequence, xxhash64

from shelfrank.operators.arrays import split_batches, to_list_array, to_matrix
from shelfrank.operators.search.block import MATCHES_SCHEMA, TargetBlock, MatchRule
from shelfrank.operators.search.cells import BATCH_ROWS
from shelfrank.operators.search.tiles import get_rows_per_tile
from shelfrank.plans.limits import get_shuffle_partitions
from shelfrank.plans.parcels import hash_to_block, cogroup_packed_blocks

# The targets are replicated to every lane, but more lanes mean that less of the output is being sorted at any one time.
_LANES_PER_CORE = 8
_MAX_LANES_PER_TILE = 8


def match_in_lanes(
    queries: DataFrame,
    members: DataFrame,
    cell_ids: np.ndarray,
    should_probe: Callable[[pa.RecordBatch], np.ndarray],
    rule: MatchRule,
) -> DataFrame:
    """Return each query's complete match list, sorted by target id.

    ``cell_ids`` must be in ascending order. ``should_probe`` maps a query batch to a boolean query-by-cell mask.
    """
    spark = queries.sparkSession
    num_cores = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    num_tiles = queries.count() / get_rows_per_tile(spark)
    num_lanes = math.ceil(
        max(
            1,
            num_tiles,
            min(_LANES_PER_CORE * num_cores, _MAX_LANES_PER_TILE * num_tiles),
        )
    )
    build_side = queries.select(
        "id",
        "features",
        "bar",
        array(hash_to_block(xxhash64("id"), num_lanes)).alias("blocks"),
    )
    stream_side = members.withColumn("blocks", sequence(lit(0), lit(num_lanes - 1)))

    def match_lane(
        lane_queries: pa.Table, target_chunks: Iterator[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        if not len(lane_queries):
            return
        probe_mask = np.vstack(
            [
                should_probe(chunk)
                for chunk in split_batches(lane_queries.to_batches(), BATCH_ROWS)
            ]
        )
        for targets in target_chunks:
            ids = targets["id"].to_numpy()
            vectors = to_matrix(targets["features"])
            cell_indices = np.searchsorted(cell_ids, targets["cell"].to_numpy())
            for cell_idx in np.unique(cell_indices):
                for batch in filter(
                    len, lane_queries.filter(probe_mask[:, cell_idx]).to_batches()
                ):
                    yield from TargetBlock(
                        ids[cell_indices == cell_idx],
                        vectors[cell_indices == cell_idx],
                        rule,
                    ).match(batch)

    return (
        cogroup_packed_blocks(
            build_side, stream_side, num_lanes, match_lane, MATCHES_SCHEMA
        )
        .sortWithinPartitions("id")
        .mapInArrow(_merge_partial_lists, MATCHES_SCHEMA)
    )


def _merge_partial_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive partial lists with the same query id. The rows for one id may span batches."""
    current_id, partial_lists = None, []
    for batch in batches:
        for query_id, start, size in zip(
            *np.unique(batch["id"].to_numpy(), return_index=True, return_counts=True)
        ):
            if partial_lists and query_id != current_id:
                yield _concat_matches(current_id, partial_lists)
                partial_lists = []
            current_id = query_id
            partial_lists.append(batch["matches"].slice(start, size).flatten())
    if partial_lists:
        yield _concat_matches(current_id, partial_lists)


def _concat_matches(
    query_id: int, partial_lists: list[pa.StructArray]
) -> pa.RecordBatch:
    matches = pa.concat_arrays(partial_lists)
    order = np.argsort(pc.struct_field(matches, "id").to_numpy(), kind="stable")
    return pa.record_batch(
        {"id": [query_id], "matches": to_list_array(matches.take(order), [len(order)])}
    )

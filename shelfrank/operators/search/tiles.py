"""Co-partition queries and index cells into tasks of bounded size.

Each cell's targets are hash-partitioned into *shards*, and the queries that probe it into *lanes*. A *tile* pairs one
shard with one lane, so a task holds a bounded number of both, even when the data is skewed toward a few cells.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfrank.operators.arrays import split_batches, to_list_array, to_matrix
from shelfrank.operators.search.block import MATCHES_SCHEMA, TargetBlock, MatchRule
from shelfrank.operators.search.cells import BATCH_ROWS, CellIndex
from shelfrank.plans.limits import VECTOR_BLOCK_ROWS
from shelfrank.plans.shaping import repartition_by_key
from shelfrank.plans.skew import Skew
from shelfrank.plans.workspace import materialize

_TILES_PER_BLOCK = 16
_TILE_KEY = ("cell", "shard", "lane")


def get_rows_per_tile(spark: SparkSession) -> int:
    """Return the approximate row limit per tile, which applies separately to targets and queries."""
    return max(1, VECTOR_BLOCK_ROWS.of(spark) // _TILES_PER_BLOCK)


def route_queries(
    queries: DataFrame,
    cell_ids: np.ndarray,
    should_probe: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Return one row per query and ``cell`` to probe.

    ``should_probe`` maps a query batch to a boolean mask with one row per query and one column per cell id.
    """

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, BATCH_ROWS):
            probe_mask = should_probe(chunk)
            yield chunk.append_column(
                "cells",
                to_list_array(
                    cell_ids[np.nonzero(probe_mask)[1]], probe_mask.sum(axis=1)
                ),
            )

    schema = "id bigint, features array<double>, bar double, cells array<int>"
    routed = queries.select("id", "features", "bar").mapInArrow(add_cells, schema)
    return materialize(routed).select(
        "id", "features", "bar", explode("cells").alias("cell")
    )


def match_in_tiles(
    probes: DataFrame,
    index: CellIndex,
    rule: MatchRule,
    excluded: DataFrame | None = None,
    one_shard: bool = False,
) -> DataFrame:
    """Return partial match lists per probe and shard of its cell. With ``one_shard``, search only the first shard."""
    rows_per_tile = get_rows_per_tile(probes.sparkSession)
    shard_counts, lane_counts = (
        df.groupBy("cell").agg(ceil(count("*") / rows_per_tile).cast("int").alias(name))
        for df, name in ((index.members, "shards"), (probes, "lanes"))
    )
    partition_counts = broadcast(
        shard_counts.join(lane_counts, "cell")
    )  # one row per cell, and the cell count is bounded
    members = index.members.join(partition_counts, "cell").withColumn(
        "shard", _hash_partition_id("shards")
    )
    queries = probes.join(partition_counts, "cell").withColumn(
        "lane", _hash_partition_id("lanes")
    )
    if one_shard:
        members = members.filter(col("shard") == 0)
        queries = queries.withColumn("shard", lit(0))
    else:
        queries = queries.withColumn("shard", _explode_partition_ids("shards"))

    queries = queries.select(*_TILE_KEY, "id", "features", "bar")
    if excluded is not None:
        queries = queries.join(
            _exclusions_by_shard(excluded, members), ["id", "cell", "shard"], "left"
        )
    members = members.withColumn("lane", _explode_partition_ids("lanes")).select(
        *_TILE_KEY, "id", "features"
    )

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(list(batches))
        tile_targets = tile.filter(pc.is_null(tile["bar"]))
        tile_queries = tile.filter(pc.is_valid(tile["bar"]))
        if len(tile_targets):  # hash partitioning can leave a shard empty
            block = TargetBlock(
                tile_targets["id"].to_numpy(), to_matrix(tile_targets["features"]), rule
            )
            for batch in tile_queries.to_batches():
                yield from block.match(batch)

    tiles = repartition_by_key(
        queries.unionByName(members, allowMissingColumns=True),
        *_TILE_KEY,
        row_count=probes.count()
    )
    return tiles.groupBy(*_TILE_KEY).applyInArrow(match_tile, MATCHES_SCHEMA)


def _hash_partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("id"), num_partitions_col).cast("int")


def _explode_partition_ids(num_partitions_col: str) -> Column:
    return explode(sequence(lit(0), col(num_partitions_col) - 1))


def _exclusions_by_shard(excluded: DataFrame, members: DataFrame) -> DataFrame:
    target_shards = members.select(col("id").alias("target_id"), "cell", "shard")
    sharded_exclusions = Skew.of(excluded, "target_id").lookup(
        excluded.distinct(), target_shards, "target_id"
    )
    return sharded_exclusions.groupBy("id", "cell", "shard").agg(
        collect_list("target_id").alias("excluded")
    )

"""Map-side join for rows shared by many blocks: they are written once, and each block filters for those it needs."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, explode, isnull, lit, transform

from shelfrank.plans.limits import MAX_DIRECT_READ_BLOCKS
from shelfrank.plans.parcels import coalesce_batches, unpack_batches
from shelfrank.plans.workspace import materialize

_BATCH_ROWS = 10_000
# Every block adds its own scans to the plan. Beyond this many ``shelf`` partitions, a shuffle is cheaper.
_MAX_DIRECT_READ_PARTITIONS = 8


def cogroup_stored_blocks(
    partitioned_df: DataFrame,
    routed_df: DataFrame,
    count: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle-free ``cogroup_in_blocks`` for materialized tables, with ``partitioned_df`` partitioned by block on disk.

    A shuffle would write each routed row to disk once per block. Here all blocks in a ``shelf`` partition share one
    copy. The number of blocks per partition is capped, which also limits the rows that a task scans and discards.
    """
    partitioned_cols = partitioned_df.columns
    routed_cols = routed_df.drop("blocks").columns

    def cogroup_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_pairs = [
            (
                batch.select(partitioned_cols).filter(pc.is_valid(batch["block"])),
                batch.select(routed_cols).filter(batch["block"].is_null()),
            )
            for batch in batches
        ]
        if batch_pairs:
            yield from func(
                *map(pa.Table.from_batches, zip(*batch_pairs))
            ).combine_chunks().to_batches(_BATCH_ROWS)

    return _build_block_partitions(partitioned_df, routed_df, count).mapInArrow(
        cogroup_partition, schema
    )


def cogroup_stored_packed_blocks(
    build_df: DataFrame,
    probe_df: DataFrame,
    count: int,
    func: Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like ``cogroup_packed_blocks``, for a packed ``build_df`` partitioned by block on disk. Skips blocks it lacks."""
    probe_cols = probe_df.drop("blocks").columns

    def cogroup_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches, build_side, probe_batches = iter(batches), [], ()
        for batch in batches:
            build_side.extend(unpack_batches(batch.filter(pc.is_valid(batch["block"]))))
            if batch["block"].null_count:
                probe_batches = chain([batch.filter(batch["block"].is_null())], batches)
                break
        if build_side:
            build_side = pa.concat_tables(build_side).combine_chunks()
            yield from func(
                build_side,
                coalesce_batches(batch.select(probe_cols) for batch in probe_batches),
            )

    if count <= _MAX_DIRECT_READ_PARTITIONS * MAX_DIRECT_READ_BLOCKS.of(
        build_df.sparkSession
    ):
        blocks_df = _build_block_partitions(build_df, materialize(probe_df), count)
    else:
        combined_df = build_df.withColumn("blocks", array("block")).unionByName(
            probe_df, allowMissingColumns=True
        )
        blocks_df = (
            combined_df.withColumn("blocks", explode("blocks"))
            .repartitionById(count, "blocks")
            .drop("blocks")
        )
    return blocks_df.sortWithinPartitions(isnull("block")).mapInArrow(
        cogroup_partition, schema
    )


def _build_block_partitions(
    partitioned_df: DataFrame, routed_df: DataFrame, count: int
) -> DataFrame:
    """Return one partition per block with the rows of both tables. Routed rows have a null ``block``."""
    blocks_per_bucket = MAX_DIRECT_READ_BLOCKS.of(partitioned_df.sparkSession)
    if count > blocks_per_bucket:
        bucket_ids = array_distinct(
            transform("blocks", lambda block: (block / blocks_per_bucket).cast("int"))
        )
        routed_df = materialize(
            routed_df.withColumn("shelf", explode(bucket_ids)), partition_by="shelf"
        )
    else:
        routed_df = routed_df.withColumn("shelf", lit(0))
    combined_df = partitioned_df.unionByName(routed_df, allowMissingColumns=True)

    def scan_block(block: int) -> DataFrame:
        predicate = f"block = {block} OR shelf = {block // blocks_per_bucket} AND array_contains(blocks, {block})"
        return combined_df.filter(predicate).coalesce(1)

    # Start with an empty scan, because Spark would run a union of only single-partition inputs as one task.
    return reduce(
        DataFrame.union, map(scan_block, range(count)), combined_df.filter("block < 0")
    ).drop("shelf", "blocks")

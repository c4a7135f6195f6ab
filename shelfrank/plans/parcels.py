"""Shuffle rows to numbered blocks as packed Arrow batches, for operations that replicate each row to many blocks."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_list,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from shelfrank.plans.limits import get_shuffle_partitions

PACKED_BATCH_SCHEMA = "block int, parcel binary"

_BATCH_BYTES = 8 << 20
# Below this many rows, the overhead of another task outweighs the gain in parallelism.
_MIN_BLOCK_ROWS = 25_000


def compute_block_count(spark: SparkSession, row_count: int, block_rows: int) -> int:
    """Return enough blocks to keep each within about ``block_rows``, and to use all cores if the row count justifies it."""
    cores = min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    parallelism = min(cores, math.ceil(row_count / _MIN_BLOCK_ROWS))
    return max(1, parallelism, math.ceil(row_count / block_rows))


def hash_to_block(hash_col: Column, count: int) -> Column:
    """Map a hash to one of ``count`` blocks."""
    return pmod(hash_col, count).cast("int").alias("block")


def assign_blocks_by_key(
    df: DataFrame, key: str, is_hot: Column, count: int
) -> tuple[Column, Column]:
    """Return the ``blocks`` columns for ``df`` and its lookup table. Hot keys are salted in ``df`` and replicated in the lookup."""
    key_block = array(hash_to_block(xxhash64(key), count))
    salted_block = array(hash_to_block(xxhash64(*df.columns), count))
    all_blocks = sequence(lit(0), lit(count - 1))
    return tuple(
        when(is_hot, hot_blocks).otherwise(key_block).alias("blocks")
        for hot_blocks in (salted_block, all_blocks)
    )


def build_routing_table(df: DataFrame, key: str) -> DataFrame:
    """Map each value of ``key`` to the ``blocks`` in which it occurs."""
    return (
        df.select(key, "block")
        .distinct()
        .groupBy(key)
        .agg(collect_list("block").alias("blocks"))
    )


def pack_batch(block: int, table: pa.Table) -> pa.RecordBatch:
    """Serialize a table into a single row holding its block number and a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return pa.record_batch(
        {
            "block": pa.array([block], pa.int32()),
            "parcel": [sink.getvalue().to_pybytes()],
        }
    )


def unpack_batches(packed: pa.Table) -> Iterator[pa.Table]:
    """Deserialize each packed batch into an Arrow table."""
    for payload in packed["parcel"]:
        yield pa.ipc.open_stream(
            payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack rows by their ``block`` column within each partition, without a shuffle."""
    return df.withColumn("blocks", array("block")).mapInArrow(
        _pack_by_block, PACKED_BATCH_SCHEMA
    )


def apply_in_blocks(
    df: DataFrame, count: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``block``. Spark shuffles and sorts a few packed batches instead of every row."""
    grouped = pack_rows(df).repartitionById(count, "block").groupBy("block")
    return grouped.applyInArrow(
        lambda packed: func(pa.concat_tables(unpack_batches(packed)).combine_chunks()),
        schema,
    )


def cogroup_in_blocks(
    partitioned_df: DataFrame,
    routed_df: DataFrame,
    count: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``block`` of ``partitioned_df`` and the rows of ``routed_df`` whose ``blocks`` include it.

    ``partitioned_df`` must already be partitioned into ``count`` blocks of bounded size. Unlike in a join, its rows are
    not widened by the lookup columns, and a routed row is shuffled once per block however many rows there reference it.
    """
    routed_schema = to_arrow_schema(routed_df.drop("blocks").schema)

    def process_block(table: pa.Table, packed: pa.Table) -> pa.Table:
        return func(
            table,
            (
                pa.concat_tables(unpack_batches(packed))
                if len(packed)
                else routed_schema.empty_table()
            ),
        )

    packed_df = routed_df.mapInArrow(
        _pack_by_block, PACKED_BATCH_SCHEMA
    ).repartitionById(count, "block")
    # Both sides may share lineage, so re-alias the columns with toDF to avoid ambiguous self-join references.
    return (
        partitioned_df.toDF(*partitioned_df.columns)
        .groupBy("block")
        .cogroup(packed_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def cogroup_packed_blocks(
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    count: int,
    func: Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames into ``count`` blocks by their ``blocks`` column and apply ``func`` to each block.

    Both sides are shuffled as packed batches. Each task holds its ``buffered_df`` rows in memory and reads ``streamed_df`` in chunks.
    """
    buffered_schema = to_arrow_schema(buffered_df.drop("blocks").schema)

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagged_tables = (
            pair
            for batch in batches
            for pair in zip(batch["is_passing"].to_pylist(), unpack_batches(batch))
        )
        buffered = buffered_schema.empty_table()
        streamed = iter(())
        for is_streamed, group in groupby(tagged_tables, itemgetter(0)):
            if is_streamed:
                streamed = coalesce_batches(
                    batch for _, table in group for batch in table.to_batches()
                )
                break
            buffered = pa.concat_tables(table for _, table in group).combine_chunks()
        yield from func(buffered, streamed)

    packed_buffered, packed_streamed = (
        df.mapInArrow(_pack_by_block, PACKED_BATCH_SCHEMA).withColumn(
            "is_passing", lit(is_streamed)
        )
        for df, is_streamed in ((buffered_df, False), (streamed_df, True))
    )
    return (
        packed_buffered.union(packed_streamed)
        .repartitionById(count, "block")
        .sortWithinPartitions("is_passing")
        .mapInArrow(process_block, schema)
    )


def _pack_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches):
        blocks = pc.list_flatten(table["blocks"]).to_numpy()
        data = table.drop_columns("blocks")
        order = np.argsort(blocks, kind="stable")
        block_ids, offsets = np.unique(blocks[order], return_index=True)
        row_indices = pc.list_parent_indices(table["blocks"]).to_numpy()[order]
        for block, indices in zip(block_ids, np.split(row_indices, offsets[1:])):
            yield pack_batch(block, data.take(indices))


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce record batches into tables of about ``_BATCH_BYTES`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()

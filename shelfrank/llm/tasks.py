"""Running numpy over texts inside tasks: in bounded chunks, row by row or into one fixed-size array."""

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Text that is worked on at once. The arrays made from it are some fifty times as large.
_CHUNK_BYTES = 1 << 20
# What a row weighs besides its text, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 64
# Input of a task that has a high fixed cost.
_LARGE_TASK_BYTES = 128 << 20
# Values of an array that travel through a shuffle as one row.
_VALUES_PER_SEGMENT = 4096
# The arrays of more tasks than this are merged in two steps, so that no task adds up a segment of all of them.
_TASKS_PER_LANE = 1024
_SEGMENT_SCHEMA = "lane bigint, segment bigint, data binary"


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive, non-empty slices that weigh less than ``limit`` without their last element."""
    chunk = (np.cumsum(weights) - weights) // limit
    cuts = np.flatnonzero(np.diff(chunk, prepend=-1, append=-1))
    return (slice(start, end) for start, end in pairwise(cuts.tolist()))


def iter_text_chunks(texts: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[pa.Array]:
    """The texts in runs of about ``size`` bytes, with null as the empty text. A text is never cut."""
    texts = texts.fill_null("")
    weights = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    yield from (texts[part] for part in slice_by_weight(weights, size))
    # A worker outlives its tasks, and Arrow would keep the memory of the largest batch that it has ever seen.
    pa.default_memory_pool().release_unused()


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """A column function from ``compute``, which gets a chunk of texts and returns one value for each."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(chunk) for chunk in iter_text_chunks(texts)])

    return arrow_udf(apply, result_type)


def coalesce_small_splits(rows: DataFrame) -> DataFrame:
    """Merge small input splits, without a shuffle, ahead of a step whose every task emits a whole array."""
    tasks = _coalesced_partition_count(rows)
    return rows.coalesce(tasks) if tasks else rows


def aggregate_to_array(
    rows: DataFrame,
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.int64,
    merge: np.ufunc = np.add,
) -> np.ndarray:
    """Fold all rows into one array of a fixed shape, such as a table of hashed counts.

    Each task starts from zeros and calls ``add(array, batch)``. The tasks' arrays are cut into segments and merged
    across a shuffle, so exactly one array is fetched however many tasks there are, and a retry counts nothing twice.
    """
    size = math.prod(shape)

    def as_rows(
        segments: Mapping[tuple[int, int], np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        filled = [
            (*place, values.tobytes())
            for place, values in segments.items()
            if values.any()
        ]
        if filled:
            yield pa.record_batch(list(zip(*filled)), ["lane", "segment", "data"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.zeros(size, dtype)
        lane = TaskContext.get().partitionId() // _TASKS_PER_LANE
        for batch in batches:
            add(flat.reshape(shape), batch)
        starts = range(0, size, _VALUES_PER_SEGMENT)
        yield from as_rows(
            {
                (lane, start): flat[start : start + _VALUES_PER_SEGMENT]
                for start in starts
            }
        )

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for start, data in zip(batch["segment"].to_pylist(), batch["data"]):
                merged[0, start] = merge(
                    merged.get((0, start), 0), np.frombuffer(data.as_buffer(), dtype)
                )
        yield from as_rows(merged)

    partial = rows.mapInArrow(fold, _SEGMENT_SCHEMA)
    if (_coalesced_partition_count(rows) or math.inf) > _TASKS_PER_LANE:
        partial = partial.repartition("lane", "segment").mapInArrow(
            merge_segments, _SEGMENT_SCHEMA
        )
    total = np.zeros(size, dtype)
    for _, start, data in (
        partial.repartition("segment")
        .mapInArrow(merge_segments, _SEGMENT_SCHEMA)
        .collect()
    ):
        total[start : start + _VALUES_PER_SEGMENT] = np.frombuffer(data, dtype)
    return total.reshape(shape)


def _coalesced_partition_count(rows: DataFrame) -> int | None:
    """The fewest tasks that keep all cores busy and each read a bounded input; None if the size is unknown."""
    size = int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(size / _LARGE_TASK_BYTES),
    )
    return tasks if tasks < 2**31 else None

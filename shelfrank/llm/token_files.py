"""Storage for a corpus as a single array of token ids, with Elias-Fano encoded document boundaries.

The array is range-partitioned by ``doc_id`` into *shards*, each written by one task. Shards are split into *blocks* of
whole documents. The output directory holds two Parquet tables, so any file system works and failed tasks can be retried:

- ``blocks``: one row per block with the concatenated ``ids`` as little-endian unsigned integers of ``id_bytes`` bytes,
  the Elias-Fano encoded document ``boundaries``, the ``doc_ids``, and the block's ``offset`` within its ``shard``.
- ``shards``: each shard's global offset, ``shard_start``. This table is written last and acts as the completion marker.

Each boundary takes about ``2.5 + log2(mean document length)`` bits, compared with 64 in a plain offset table.
"""

from collections.abc import Collection, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_overlap,
    asc,
    asc_nulls_last,
    broadcast,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm import elias_fano
from shelfrank.llm.elias_fano import EliasFano
from shelfrank.llm.tasks import iter_text_chunks
from shelfrank.llm.tokenizing import Encoder, Vocabulary
from shelfrank.operators.arrays import to_list_array

_BLOCK_SCHEMA = (
    "shard int, offset bigint, n_tokens bigint, doc_ids array<bigint>, "
    f"boundaries {elias_fano.ENCODED_SCHEMA}, id_bytes int, ids binary"
)
_SHARD_SCHEMA = "shard int, shard_start bigint"
# Larger batches have a lower proportion of distinct words to encode.
_ENCODE_BATCH_BYTES = 4 << 20
# Rows are large and unique, so use small row groups and disable dictionary encoding.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    block_tokens: int = 1 << 18,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write the token ids to a new directory in ascending ``doc_id`` order.

    A null or empty text produces only the end token. Rows with duplicate ids are all written, ordered by text hash,
    and null ids sort last. A document longer than ``block_tokens`` produces an oversized block. Empty input produces
    a directory that reads back as empty. The number of shards equals the number of shuffle partitions.
    """
    spark = docs.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))
    # Workers keep broadcast values across tasks, so storing the encoder here lets them reuse it and its word cache.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(vocabulary.path).read_text(encoding="utf-8")}
    )

    def encode_documents(
        batches: Iterator[pa.RecordBatch], encoder: Encoder
    ) -> Iterator[tuple[int, int | None, bytes]]:
        for batch in batches:
            ids = (
                packed
                for texts in iter_text_chunks(batch["text"], _ENCODE_BATCH_BYTES)
                for packed in encoder(texts)
            )
            yield from zip(batch["shard"].to_pylist(), batch["doc_id"].to_pylist(), ids)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], vocabulary
            )
        encoder = broadcast_state.value["encoder"]
        for block in _pack_blocks(
            encode_documents(batches, encoder), encoder.dtype.itemsize, block_tokens
        ):
            yield pa.RecordBatch.from_pylist([block], arrow_schema)

    sort_keys = [asc_nulls_last("doc_id"), asc("text_hash")]
    df = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = df.select(
        spark_partition_id().alias("shard"), "doc_id", "text"
    ).mapInArrow(write_shard, _BLOCK_SCHEMA)
    blocks = blocks.withColumns(
        {"first_doc_id": array_min("doc_ids"), "last_doc_id": array_max("doc_ids")}
    )
    blocks.write.options(**_WRITE_OPTIONS).parquet(f"{output_dir}/blocks")

    # The unpartitioned window is safe because its input has only one row per shard.
    shard_sizes = (
        _read_blocks(spark, output_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{output_dir}/shards"
    )


def read_token_files(
    spark: SparkSession,
    input_dir: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, global offset ``start``, ``n_tokens`` and ``ids`` for all documents, or only for ``doc_ids``.

    ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers. Filtering by
    ``doc_ids`` prunes row groups outside the id range and decodes only the required boundaries within each block.
    """
    blocks = _read_blocks(spark, input_dir)
    id_filter = None if doc_ids is None else set(doc_ids)
    if id_filter is not None:
        in_range = (col("first_doc_id") <= max(id_filter, default=0)) & (
            col("last_doc_id") >= min(id_filter, default=0)
        )
        blocks = blocks.where(
            in_range
            & arrays_overlap("doc_ids", lit(sorted(id_filter)).cast("array<bigint>"))
        )

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _unpack_block(batch.slice(i, 1).to_pylist()[0], id_filter, packed)

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{input_dir}/shards")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return blocks.join(broadcast(shards), "shard").mapInArrow(unpack_blocks, schema)


def _read_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(
        f"{_BLOCK_SCHEMA}, first_doc_id bigint, last_doc_id bigint"
    ).parquet(f"{base_dir}/blocks")


def _pack_blocks(
    documents: Iterable[tuple[int, int | None, bytes]], id_bytes: int, block_tokens: int
) -> Iterator[dict]:
    """Pack the documents of one shard, given as (shard, doc_id, ids) tuples, into blocks."""
    offset = 0
    for batch in _batch_documents(documents, id_bytes * block_tokens):
        shards, doc_ids, ids = zip(*batch)
        boundaries = np.cumsum([0, *map(len, ids)]) // id_bytes
        yield {
            "shard": shards[0],
            "offset": offset,
            "n_tokens": int(boundaries[-1]),
            "doc_ids": doc_ids,
            "boundaries": EliasFano.encode(boundaries)._asdict(),
            "id_bytes": id_bytes,
            "ids": b"".join(ids),
        }
        offset += int(boundaries[-1])


def _batch_documents(
    documents: Iterable[tuple[int, int | None, bytes]], min_bytes: int
) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for document in documents:
        batch.append(document)
        batch_bytes += len(document[-1])
        if batch_bytes >= min_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _unpack_block(
    block: dict, id_filter: set[int] | None, packed: bool
) -> pa.RecordBatch:
    boundaries = EliasFano(**block["boundaries"])
    indices = [
        i
        for i, doc_id in enumerate(block["doc_ids"])
        if id_filter is None or doc_id in id_filter
    ]
    offsets = {i: boundaries.select(i) for i in {*indices, *(i + 1 for i in indices)}}
    all_ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")
    ids = [all_ids[offsets[i] : offsets[i + 1]].astype("<i4") for i in indices]
    token_counts = np.array([len(tokens) for tokens in ids])
    return pa.record_batch(
        {
            "doc_id": pa.array([block["doc_ids"][i] for i in indices], pa.int64()),
            "start": [
                block["shard_start"] + block["offset"] + offsets[i] for i in indices
            ],
            "n_tokens": token_counts,
            "ids": (
                [tokens.tobytes() for tokens in ids]
                if packed
                else to_list_array(np.concatenate(ids), token_counts)
            ),
        }
    )

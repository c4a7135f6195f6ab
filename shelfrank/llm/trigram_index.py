"""An inverted index from trigrams to documents, implemented with built-in DataFrame functions only.

Posting lists are stored as bitmaps: one row per trigram and ``block`` of 64 consecutive ids, with one bit in ``docs``
per document. Intersection and union become bitwise AND and OR within a block, and even a trigram that occurs in every
document is spread across blocks like any other, which avoids skew.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    exists,
    explode_outer,
    expr,
    length,
    lit,
    lower,
    sequence,
    substring,
    when,
)

from shelfrank.llm.trigram_query import AllOf, Query, trigrams_in

# Texts are first split into overlapping chunks so that array and row sizes do not grow with text length.
_CHUNK_BYTES = 512


def build_index(docs: DataFrame) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``docs``) for every byte trigram in each lowercased text.

    To serve many searches, store the index sorted by trigram. If it is queried directly, Catalyst pushes the filter on
    ``trigram`` below the shuffle, so only the posting lists needed by the search are built.
    """
    encoded = docs.select(
        doc_block().alias("block"),
        doc_bit().alias("bit"),
        lower("text").cast("binary").alias("all"),
    )
    chunks = _split_into_chunks(encoded, "all", _CHUNK_BYTES, "piece")
    trigrams = _split_into_chunks(chunks, "piece", 1, "bytes")
    # Queries only contain ASCII, so trigrams that split a multi-byte character are harmless.
    trigram = col("bytes").cast("string").alias("trigram")
    return trigrams.groupBy(trigram, "block").agg(bit_or("bit").alias("docs"))


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``block`` and ``candidates``, an array of one bitmap per query, for blocks with at least one candidate.

    Each query must have at least one required trigram.
    """
    trigrams = sorted(set().union(*map(trigrams_in, queries)))
    column_names = {trigram: f"posting_{i}" for i, trigram in enumerate(trigrams)}
    postings = [
        bit_or(when(col("trigram") == trigram, col("docs")).otherwise(0)).alias(name)
        for trigram, name in column_names.items()
    ]

    def to_bitmap(query: Query) -> Column:
        if isinstance(query, str):
            return col(column_names[query])
        return reduce(
            Column.bitwiseAND if isinstance(query, AllOf) else Column.bitwiseOR,
            map(to_bitmap, query.parts),
        )

    blocks = index.filter(col("trigram").isin(trigrams)).groupBy("block").agg(*postings)
    candidates = blocks.select(
        "block", array(*map(to_bitmap, queries)).alias("candidates")
    )
    return candidates.filter(exists("candidates", lambda bitmap: bitmap != 0))


def doc_block() -> Column:
    """Return the block number of ``doc_id``. Documents with duplicate or null ids become candidates together."""
    return expr("shiftright(coalesce(doc_id, 0L), 6)")


def doc_bit() -> Column:
    """Return the bitmask for ``doc_id`` within its block."""
    return expr("shiftleft(1L, CAST(coalesce(doc_id, 0L) & 63 AS INT))")


def _split_into_chunks(
    df: DataFrame, input_col: str, step: int, output_col: str
) -> DataFrame:
    """Explode the binary ``input_col`` into one row per ``step`` trigrams, with their bytes in ``output_col``."""
    starts = when(
        length(input_col) >= 3, sequence(lit(1), length(input_col) - 2, lit(step))
    )
    # With a plain explode, Catalyst would infer a filter that evaluates the start offsets a second time.
    exploded = df.select("*", explode_outer(starts).alias("start")).filter(
        col("start").isNotNull()
    )
    return exploded.select(
        "block", "bit", substring(input_col, col("start"), step + 2).alias(output_col)
    )

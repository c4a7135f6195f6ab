"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from shelfrank.llm.identity import (
    row_key_column,
    select_one_per_row_key,
    exclude_by_row_key,
)
from shelfrank.llm.pigeonhole import find_hamming_edges
from shelfrank.llm.tasks import make_text_udf
from shelfrank.operators.components import connected_components
from shelfrank.plans.skew import Skew
from shelfrank.plans.workspace import materialize_with_metrics

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Each shingle of ``shingle_words`` words,
    joined by spaces, is hashed with XXH64, and a bit is set if it is set in more than half of the hashes. A shorter
    text forms a single shingle. Null or blank text has fingerprint 0.
    """

    def hash_text(encoded: bytes) -> bytes:
        words = encoded.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
        votes = np.zeros(64, np.int64)
        for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(
                -1, 64
            )
            votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
        return np.packbits(votes > 0).tobytes()

    def hash_texts(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.cast(pa.binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return make_text_udf(hash_texts, "bigint")(text)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id`` is the minimum id
    in the connected component. All texts without words share a component. Rows with a null id are connected like any
    other, but ``component_id`` is null only if every id in the component is null. Duplicate rows are preserved.
    """
    keyed_docs = _with_canonical_keys(docs, shingle_words, max_distance)
    return keyed_docs.select(
        "identity.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the minimum id, with all its columns.

    Ties on id are broken by a hash of the text. If rows match on both, only one is kept.
    """
    keyed_docs = _with_canonical_keys(docs, shingle_words, max_distance)
    key_counts = keyed_docs.groupBy(
        "identity", (col("identity") == col("keeper")).alias("stays")
    ).count()
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.filter("count > 1 OR NOT stays"), repeated=count_if("stays")
    )
    unique_docs = exclude_by_row_key(docs, duplicate_keys, metrics["rows"])
    return (
        unique_docs.union(
            select_one_per_row_key(
                docs, duplicate_keys.filter("stays"), metrics["repeated"]
            )
        )
        if metrics["repeated"]
        else unique_docs
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``identity``), its ``fingerprint``, and the minimum key in its component (``keeper``)."""
    hashed = docs.select(
        row_key_column(),
        simhash_fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints, doc_metrics = materialize_with_metrics(hashed)
    # Deduplicate fingerprints first so that exact duplicates add nothing to the cost of the search.
    distinct_fingerprints, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, metrics["rows"], max_distance)
    )

    members = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members, metrics = materialize_with_metrics(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_keys = members.groupBy("component").agg(F.min("first").alias("keeper"))
    canonical_keys = Skew.of(members, "component", row_count=metrics["rows"]).lookup(
        members, canonical_keys, "component"
    )
    fingerprint_skew = Skew.of(
        fingerprints, "fingerprint", row_count=doc_metrics["rows"]
    )
    return fingerprint_skew.lookup(
        fingerprints, canonical_keys.select("fingerprint", "keeper"), "fingerprint"
    )

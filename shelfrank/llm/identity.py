"""Row keys for joining results back to documents with null or duplicate ids and arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct, to_json, xxhash64

from shelfrank.plans.joins import broadcast_if_small


def row_key_column() -> Column:
    """Return the ``identity`` struct column, a key on id and text hash that sorts by id with nulls last."""
    id_is_null = col("doc_id").isNull().alias("unnamed")
    text_hash = xxhash64("text").alias("text_hash")
    return struct(id_is_null, "doc_id", text_hash).alias("identity")


def exclude_by_row_key(docs: DataFrame, row_keys: DataFrame, count: int) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``row_keys``, which has ``count`` rows."""
    return _join(docs, row_keys, count, "left_anti").select("row.*")


def select_one_per_row_key(
    docs: DataFrame, row_keys: DataFrame, count: int
) -> DataFrame:
    """Return one row of ``docs`` for each of the ``count`` keys, choosing the row whose JSON form sorts first."""
    matched = _join(docs, row_keys, count, "left_semi")
    return (
        matched.groupBy("identity")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _join(docs: DataFrame, row_keys: DataFrame, count: int, how: str) -> DataFrame:
    # Wrap the document columns in a struct to avoid name collisions with the columns used here.
    wrapped = docs.select(struct("*").alias("row"), row_key_column())
    return wrapped.join(
        broadcast_if_small(row_keys.select("identity"), count), "identity", how
    )

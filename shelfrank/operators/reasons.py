"""Recommendation explanations for the storefront, in the form "because you liked ..."."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from shelfrank.config import SIMILARITY_THRESHOLD
from shelfrank.functions.numbers import RANKING_SCALE, rounded_sort_key
from shelfrank.operators.arrays import to_padded_transpose, row_norms, lookup_indices
from shelfrank.operators.history import get_liked_pairs
from shelfrank.operators.model import FactorModel
from shelfrank.plans.limits import get_packed_batch_rows
from shelfrank.plans.parcels import (
    hash_to_block,
    cogroup_in_blocks,
    build_routing_table,
)
from shelfrank.plans.skew import Skew
from shelfrank.plans.workspace import materialize_with_metrics
from shelfrank.tables import USER_PRODUCT_KEY

_EXPLANATION_SCHEMA = "user_id bigint, product_id bigint, list_rank int, n_supporting bigint, because_id bigint, similarity double"
_COSINE_BATCH_SIZE = 1 << 16


def with_reasons(
    rec_lists: DataFrame,
    model: FactorModel,
    ratings: DataFrame,
    floor: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return one row per entry of the stored ``rec_lists``, explained by similar products the user liked.

    ``n_supporting`` counts the liked products with cosine similarity above ``floor``, and ``because_id`` is the most
    similar one, with ties broken by lowest id. Recommendations and likes are shuffled as ids only, and each vector
    is sent once to every user block that needs it. Hot users' likes are salted to mitigate skew.
    """
    skew = Skew.of(ratings, "user_id")
    vectors = model.products.select("product_id", "features")
    is_hot_user = skew.is_hot("user_id")
    salt = when(is_hot_user, pmod(xxhash64("product_id"), skew.shares)).alias("share")
    grouped_likes = (
        get_liked_pairs(ratings)
        .select("*", salt)
        .repartition("user_id", "share")
        .groupBy("user_id", "share")
    )
    recommended = rec_lists.select(
        "user_id", col("recs.product_id").alias("listed")
    ).filter(size("listed") > 0)
    joined = recommended.join(
        grouped_likes.agg(collect_list("product_id").alias("liked")), "user_id", "left"
    )
    joined = joined.withColumn("liked", coalesce("liked", array()))
    required_ids = concat("listed", "liked")
    joined, metrics = materialize_with_metrics(
        joined,
        ids=F.sum(size(required_ids)),
        split=F.sum(when(is_hot_user, size(required_ids))),
    )

    def explain_in_blocks(users: DataFrame, id_count: int) -> DataFrame:
        block_count = max(
            1, math.ceil(id_count / get_packed_batch_rows(users.sparkSession))
        )
        users = users.select(
            "*", hash_to_block(xxhash64("user_id", "share"), block_count)
        )
        routes = build_routing_table(
            users.select("block", explode(required_ids).alias("product_id")),
            "product_id",
        )
        partitioned_users = users.repartitionById(block_count, "block")
        routed_vectors = routes.join(vectors, "product_id")
        return cogroup_in_blocks(
            partitioned_users,
            routed_vectors,
            block_count,
            partial(_explain_block, floor=floor),
            _EXPLANATION_SCHEMA,
        )

    unsalted_results = explain_in_blocks(
        joined.filter(~is_hot_user), metrics["ids"] or 0
    )
    if not metrics["split"]:
        return unsalted_results
    sortable_reason = struct(
        -rounded_sort_key("similarity"), "because_id", "similarity"
    )
    best_reason = F.min(when(col("n_supporting") > 0, sortable_reason)).alias("closest")
    partial_results = explain_in_blocks(
        joined.filter(is_hot_user), metrics["split"]
    ).groupBy(*USER_PRODUCT_KEY, "list_rank")
    merged_results = partial_results.agg(
        F.sum("n_supporting").alias("n_supporting"), best_reason
    )
    return unsalted_results.union(
        merged_results.select(
            *USER_PRODUCT_KEY,
            "list_rank",
            "n_supporting",
            "closest.because_id",
            "closest.similarity"
        )
    )


def _explain_block(users: pa.Table, vectors: pa.Table, floor: float) -> pa.Table:
    rec_ids, liked_ids = (pc.list_flatten(users[name]) for name in ("listed", "liked"))
    list_sizes, like_counts = (
        pc.list_value_length(users[name]).to_numpy() for name in ("listed", "liked")
    )
    rec_vector_idx, liked_vector_idx = (
        lookup_indices(vectors["product_id"], ids) for ids in (rec_ids, liked_ids)
    )
    features_by_dim, liked_ids = (
        to_padded_transpose(vectors["features"]),
        liked_ids.to_numpy(),
    )
    norms = row_norms(features_by_dim.T)
    user_idx = np.repeat(np.arange(len(users)), list_sizes)
    like_offsets = (np.cumsum(like_counts) - like_counts)[user_idx]
    likes_per_rec = like_counts[user_idx]

    n_supporting, because_ids, similarity = (
        np.zeros(len(rec_ids), dtype) for dtype in (np.int64, np.int64, np.float64)
    )
    batch_boundaries = (
        np.flatnonzero(np.diff(np.cumsum(likes_per_rec) // _COSINE_BATCH_SIZE)) + 1
    )
    for batch in np.split(np.arange(len(rec_ids)), batch_boundaries):
        rec_idx = np.repeat(batch, likes_per_rec[batch])
        like_idx = like_offsets[rec_idx] + _positions_in_lists(likes_per_rec[batch])
        left_idx, right_idx = rec_vector_idx[rec_idx], liked_vector_idx[like_idx]
        denominators = norms[left_idx] * norms[right_idx]
        dot_products = sum(
            dim.take(left_idx) * dim.take(right_idx) for dim in features_by_dim
        )
        cosines = np.divide(
            dot_products,
            denominators,
            out=np.full(len(denominators), -np.inf),
            where=denominators > 0,
        )
        is_supporting = (cosines > floor) & (left_idx != right_idx)
        rec_idx, ids, cosines = (
            rec_idx[is_supporting],
            liked_ids[like_idx[is_supporting]],
            cosines[is_supporting],
        )
        supported_idx, group_starts, group_sizes = np.unique(
            rec_idx, return_index=True, return_counts=True
        )
        best_idx = np.lexsort((ids, -np.rint(cosines * RANKING_SCALE), rec_idx))[
            group_starts
        ]
        (
            n_supporting[supported_idx],
            because_ids[supported_idx],
            similarity[supported_idx],
        ) = (group_sizes, ids[best_idx], cosines[best_idx])
    return pa.table(
        {
            "user_id": users["user_id"].take(user_idx),
            "product_id": rec_ids,
            "list_rank": (_positions_in_lists(list_sizes) + 1).astype(np.int32),
            "n_supporting": n_supporting,
            "because_id": pa.array(because_ids, mask=n_supporting == 0),
            "similarity": pa.array(similarity, mask=n_supporting == 0),
        }
    )


def _positions_in_lists(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its list, for flattened lists of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)

"""Model-free product similarity: the cosine similarity of the sets of users who like each product (its ``fans``).

Co-occurrence counting is quadratic in each user's likes, so users who like a large share of the catalog would dominate
the cost. They are excluded from the counting and encoded in a per-product bitmask instead. Their likes still count in
full, both in pairs generated by other users and, through a tiled search, in pairs that only masked users have in common.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from shelfrank.config import LIKE_THRESHOLD, RECOMMENDATION_LIST_SIZE
from shelfrank.functions.numbers import rounded_sort_key
from shelfrank.operators.arrays import to_list_array, to_matrix
from shelfrank.operators.history import get_liked_pairs
from shelfrank.operators.neighbors import EDGE_KEY
from shelfrank.plans.joins import fits_broadcast
from shelfrank.plans.limits import GROUP_ROWS, HOT_KEY_ROWS
from shelfrank.plans.ranking import top_n_per_group
from shelfrank.plans.shaping import repartition_by_key
from shelfrank.plans.skew import Skew
from shelfrank.plans.workspace import materialize, materialize_with_metrics
from shelfrank.tables import USER_PRODUCT_KEY

# A mask bit costs about 1/6,000 as much as counting a pair, so masking pays off for the top 256 high-activity users
# and for any other who likes 1/64 of the catalog. Capping the number of masked users keeps a mask within 2 KB.
_ALWAYS_MASKED = 256
_MASKED_SHARE = 1 / 64
_MAX_BITMASK_USERS = 16_384
_TILE_GROUPS = 4


def find_co_liked_products(
    ratings: DataFrame,
    size: int = RECOMMENDATION_LIST_SIZE,
    min_common: int = 3,
    like_threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Return each product's top ``size`` neighbors among those co-liked by at least ``min_common`` users."""
    spark = ratings.sparkSession
    group_rows = GROUP_ROWS.of(ratings.sparkSession)
    likes, like_metrics = materialize_with_metrics(
        get_liked_pairs(ratings, like_threshold),
        catalog=approx_count_distinct("product_id"),
    )
    skew = Skew.of(likes, *USER_PRODUCT_KEY, row_count=like_metrics["rows"])
    like_counts = likes.groupBy("user_id").agg(F.count("*").alias("n_liked"))
    top_users = (
        like_counts.filter(col("n_liked") > group_rows)
        .orderBy(desc("n_liked"), "user_id")
        .take(_MAX_BITMASK_USERS)
    )
    masked_users = [
        user
        for i, (user, n) in enumerate(top_users)
        if i < _ALWAYS_MASKED or n > _MASKED_SHARE * like_metrics["catalog"]
    ]
    word_count = max(math.ceil(len(masked_users) / 64), 1)

    user_bits = pa.table(
        {
            "user_id": pa.array(masked_users, pa.int64()),
            "bit": np.arange(len(masked_users), dtype=np.int32),
        }
    )
    likes = likes.join(broadcast(spark.createDataFrame(user_bits)), "user_id", "left")
    aggregates = (
        F.count("*").alias("fans"),
        F.count("bit").alias("n_masked"),
        _build_bitmask(word_count).alias("mask"),
    )
    products, product_metrics = materialize_with_metrics(
        likes.groupBy("product_id").agg(*aggregates).filter(col("fans") >= min_common),
        heavy=count_if(col("n_masked") >= min_common),
    )

    unmasked_likes = skew.lookup(
        likes.filter(isnull("bit")).drop("bit"), products.drop("mask"), "product_id"
    )
    pairs = _count_common_users(
        materialize(skew.lookup(unmasked_likes, like_counts, "user_id")),
        min_common,
        group_rows,
    )
    if product_metrics["heavy"]:
        heavy_products = products.filter(col("n_masked") >= min_common)
        pairs = pairs.unionByName(
            _find_bitmask_candidates(
                heavy_products, product_metrics["heavy"], min_common, size
            )
        )
    pairs = pairs.groupBy(*EDGE_KEY).agg(F.sum("n_counted").alias("n_counted"))

    mask_overlap_sql = " + ".join(
        f"bit_count(mask[{word}] & other_mask[{word}])" for word in range(word_count)
    )
    scored = (
        _join_pair_products(
            pairs,
            products.drop("n_masked"),
            fits_broadcast(spark, product_metrics["rows"] * word_count),
        )
        .withColumn("n_common", col("n_counted") + expr(mask_overlap_sql))
        .filter(col("n_common") >= min_common)
        .withColumn(
            "score",
            col("n_common") / sqrt(col("fans").cast("double") * col("other_fans")),
        )
    )
    top_neighbors = top_n_per_group(
        scored, ["product_id"], [rounded_sort_key("score").desc(), "similar_id"], size
    )
    return top_neighbors.select(*EDGE_KEY, "list_rank", "n_common", "score")


def _build_bitmask(word_count: int) -> Column:
    return array(
        *(
            expr(f"bit_or(if(bit div 64 = {i}, shiftleft(1L, bit % 64), 0L))")
            for i in range(word_count)
        )
    )


def _join_pair_products(
    pairs: DataFrame, products: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Join the like count and bitmask of both products to each pair. Popular products skew both join keys."""
    other_products = products.toDF("similar_id", "other_fans", "other_mask")
    if can_broadcast:
        return pairs.join(broadcast(products), "product_id").join(
            broadcast(other_products), "similar_id"
        )
    pairs, metrics = materialize_with_metrics(pairs)
    skew = Skew.of(pairs, *EDGE_KEY, row_count=metrics["rows"])
    return skew.lookup(
        skew.lookup(pairs, other_products, "similar_id"), products, "product_id"
    )


def _count_common_users(
    likes: DataFrame, min_common: int, basket_rows: int
) -> DataFrame:
    """Return partial counts of common users per product pair, pruning pairs that cannot reach ``min_common``.

    Users' baskets are partitioned by product, then exploded and counted locally, so the pairs are not shuffled.
    Large baskets are split by product hash, and popular products are salted by user hash.
    """
    basket_count = ceil(col("n_liked") / basket_rows)
    baskets = likes.groupBy(
        "user_id", pmod(xxhash64("product_id"), basket_count).alias("basket")
    ).agg(collect_list("product_id").alias("contents"))
    salt_count = ceil(col("fans") / HOT_KEY_ROWS.of(likes.sparkSession))
    salted_likes = likes.select(
        "*",
        explode(sequence(lit(0), basket_count - 1)).alias("basket"),
        pmod(xxhash64("user_id"), salt_count).alias("part"),
    )
    group_cols = ["product_id", "part", "fans", "n_masked"]
    product_baskets = salted_likes.join(baskets, ["user_id", "basket"]).select(
        *group_cols, "contents"
    )
    counts = (
        repartition_by_key(product_baskets, "product_id", "part")
        .select(*group_cols, explode("contents").alias("similar_id"))
        .groupBy(*group_cols, "similar_id")
        .agg(F.count("*").alias("n_counted"))
    )
    may_qualify = (salt_count > 1) | (col("n_counted") + col("n_masked") >= min_common)
    return counts.filter((col("similar_id") != col("product_id")) & may_qualify).select(
        *EDGE_KEY, "n_counted"
    )


def _find_bitmask_candidates(
    products: DataFrame, count: int, min_common: int, size: int
) -> DataFrame:
    """Find candidate pairs that could rank in a product's top ``size`` based on masked users alone.

    Products with the same mask have the same top neighbors, and among them those with the fewest likes score highest
    against any product. Each distinct mask is therefore queried once and contributes its first ``size`` products as
    candidates, plus one to allow for dropping the self-match.
    """
    representatives, metrics = materialize_with_metrics(
        top_n_per_group(products, ["mask"], ["fans", "product_id"], size + 1)
    )
    grid_size = math.ceil(
        metrics["rows"] / (_TILE_GROUPS * GROUP_ROWS.of(products.sparkSession))
    )
    hash_index = pmod(F.hash("product_id"), grid_size)
    all_indices = explode(sequence(lit(0), lit(grid_size - 1)))
    queries = representatives.filter(col("list_rank") == 1).select(
        "mask", hash_index.alias("lane"), all_indices.alias("shard")
    )
    candidates = representatives.select(
        "mask",
        "product_id",
        "fans",
        all_indices.alias("lane"),
        hash_index.alias("shard"),
    )
    tiles = repartition_by_key(
        queries.unionByName(candidates, allowMissingColumns=True), "lane", "shard"
    ).groupBy("lane", "shard")
    tile_results = tiles.applyInArrow(
        lambda tile: _top_k_in_tile(tile, min_common, size + 1),
        "mask array<bigint>, partners array<struct<similar_id: bigint, strength: double>>",
    )

    neighbors = tile_results.select("mask", inline("partners"))
    top_neighbors = top_n_per_group(
        neighbors, ["mask"], [desc("strength"), "similar_id"], size + 1
    ).select("mask", "similar_id")
    pairs = Skew.of(products, "mask", row_count=count).lookup(
        products, top_neighbors, "mask"
    )
    return pairs.filter(col("similar_id") != col("product_id")).select(
        *EDGE_KEY, lit(0).alias("n_counted")
    )


def _top_k_in_tile(tile: pa.Table, min_common: int, limit: int) -> pa.Table:
    """Return each query mask's top ``limit`` candidates by squared overlap over like count, breaking ties by lowest id."""
    queries = tile.filter(tile["fans"].is_null())
    candidates = tile.filter(tile["fans"].is_valid()).sort_by("product_id")
    overlap = np.zeros((len(queries), len(candidates)), np.int32)
    for query_words, candidate_words in zip(
        *(to_matrix(side["mask"]).view(np.uint64).T for side in (queries, candidates))
    ):
        overlap += np.bitwise_count(query_words[:, None] & candidate_words)
    selected = overlap >= min_common
    scores = selected * overlap * overlap / candidates["fans"].to_numpy()
    if len(candidates) > limit:
        cutoff = np.partition(scores, -limit, axis=1)[:, [-limit]]
        above, tied = scores > cutoff, scores == cutoff
        selected &= above | (
            tied & (tied.cumsum(axis=1) <= limit - above.sum(axis=1, keepdims=True))
        )
    ids = candidates["product_id"].to_numpy()[np.nonzero(selected)[1]]
    neighbors = pa.StructArray.from_arrays(
        [ids, scores[selected]], ["similar_id", "strength"]
    )
    return pa.table(
        {
            "mask": queries["mask"],
            "partners": to_list_array(neighbors, selected.sum(axis=1)),
        }
    )

"""Latent factor model and its recommendations. A predicted rating is the dot product of a user and a product vector."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, get, isnotnull

from shelfrank.config import (
    RECOMMENDATION_LIST_SIZE,
    PREDICTION_THRESHOLD,
    SIMILARITY_THRESHOLD,
    ModelParams,
)
from shelfrank.functions.vectors import dot, is_valid_vector
from shelfrank.operators.arrays import to_padded_transpose, lookup_indices
from shelfrank.operators.history import get_rated_pairs
from shelfrank.operators.search.approximate import (
    estimate_pair_counts,
    find_matches_approx,
    find_pairs_approx,
)
from shelfrank.operators.search.block import MatchRule
from shelfrank.operators.search.exact import find_matches
from shelfrank.plans.limits import RATING_BLOCK_ROWS, get_packed_batch_rows
from shelfrank.plans.parcels import (
    compute_block_count,
    assign_blocks_by_key,
    cogroup_packed_blocks,
    build_routing_table,
)
from shelfrank.plans.ranking import explode_with_rank
from shelfrank.plans.shaping import evaluate_once
from shelfrank.plans.skew import Skew
from shelfrank.tables import USER_PRODUCT_KEY, RECS_TYPE

_BATCH_ROWS = 10_000


def filter_valid_vectors(factors: DataFrame, rank: int = ModelParams.rank) -> DataFrame:
    """Keep the rows whose ``features`` array holds exactly ``rank`` finite values."""
    return (
        evaluate_once(factors, is_valid_vector("features", rank).alias("is_whole"))
        .filter("is_whole")
        .drop("is_whole")
    )


@dataclass(frozen=True)
class FactorModel:
    """Valid factor vectors for ``users`` and ``products``. Each DataFrame has its id column and ``features``."""

    users: DataFrame
    products: DataFrame
    rank: int = ModelParams.rank

    @classmethod
    def of(
        cls, users: DataFrame, products: DataFrame, rank: int = ModelParams.rank
    ) -> "FactorModel":
        """Build a model from stored vectors, treating invalid vectors as missing."""
        return cls(
            filter_valid_vectors(users, rank),
            filter_valid_vectors(products, rank),
            rank,
        )

    def predict(
        self,
        pairs: DataFrame,
        skew: Skew,
        keep_unknown: bool = True,
        row_count: int = 0,
    ) -> DataFrame:
        """Add a ``prediction`` column to (user, product) pairs.

        Pairs missing either vector get a null prediction, or are dropped if ``keep_unknown`` is false. When
        ``row_count`` is large, pairs are scored in blocks to avoid joining vectors onto every row.
        """
        spark = pairs.sparkSession
        if (batch_count := math.ceil(row_count / get_packed_batch_rows(spark))) > 1:
            block_count = min(
                batch_count,
                compute_block_count(spark, row_count, RATING_BLOCK_ROWS.of(spark)),
            )
            predictions = self._predict_in_blocks(pairs, skew, block_count)
            return (
                predictions
                if keep_unknown
                else predictions.filter(isnotnull("prediction"))
            )
        join_type = "left" if keep_unknown else "inner"
        users = self.users.select("user_id", col("features").alias("taste"))
        products = self.products.select("product_id", col("features").alias("traits"))
        joined = skew.lookup(
            skew.lookup(pairs, users, "user_id", join_type),
            products,
            "product_id",
            join_type,
        )
        return joined.select(
            *pairs.columns, dot("taste", "traits", self.rank).alias("prediction")
        )

    def top_products(
        self,
        size: int = RECOMMENDATION_LIST_SIZE,
        floor: float = PREDICTION_THRESHOLD,
        exclude_rated: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``recs``, sorted by descending score, for each user with a prediction above ``floor``."""
        excluded_pairs = (
            None
            if exclude_rated is None
            else get_rated_pairs(exclude_rated).toDF("id", "target_id")
        )
        matches = find_matches(
            *self._sides(),
            MatchRule(cosine=False, floor=floor, limit=size),
            excluded_pairs,
        )
        return _matches_to_recs(matches, "user_id")

    def nearly_top_products(
        self, size: int = RECOMMENDATION_LIST_SIZE, floor: float = PREDICTION_THRESHOLD
    ) -> DataFrame:
        """Approximate ``top_products`` at a fraction of the cost, with about 97% recall."""
        return _matches_to_recs(
            find_matches_approx(
                *self._sides(), MatchRule(cosine=False, floor=floor, limit=size)
            ),
            "user_id",
        )

    def audiences(
        self,
        ratings: DataFrame,
        size: int = RECOMMENDATION_LIST_SIZE,
        floor: float = PREDICTION_THRESHOLD,
    ) -> DataFrame:
        """Return each product's top-scoring users among those who have not rated it, one row per product and user."""
        users, products = self._sides()
        excluded_pairs = get_rated_pairs(ratings).toDF("target_id", "id")
        matches = find_matches(
            products,
            users,
            MatchRule(cosine=False, floor=floor, limit=size),
            excluded_pairs,
        )
        ranked_users = explode_with_rank(
            matches.withColumnRenamed("id", "product_id"), "matches"
        )
        return ranked_users.select(
            "product_id", col("id").alias("user_id"), "list_rank", "score"
        )

    def _predict_in_blocks(self, pairs: DataFrame, skew: Skew, count: int) -> DataFrame:
        """Score pairs in ``count`` blocks partitioned by user, so that only hot users' vectors are replicated.

        Each block keeps its vectors in memory and streams its rows. Blocks can therefore be large, which limits
        the replication of product vectors.
        """
        pair_blocks, vector_blocks = assign_blocks_by_key(
            pairs, "user_id", skew.is_hot("user_id"), count
        )
        blocked_pairs = pairs.select("*", pair_blocks)
        users = self.users.select("user_id", "features", vector_blocks)
        routes = build_routing_table(
            blocked_pairs.withColumn("block", get("blocks", 0)), "product_id"
        )
        products = routes.join(
            self.products.select("product_id", "features"), "product_id"
        )
        vectors = users.unionByName(products, allowMissingColumns=True)
        schema = f"{pairs.schema.toNullable().toDDL()}, prediction double"
        return cogroup_packed_blocks(
            vectors, blocked_pairs, count, _predict_block, schema
        )

    def _sides(self) -> tuple[DataFrame, DataFrame]:
        return _searchable_vectors(self.users, "user_id"), _searchable_vectors(
            self.products, "product_id"
        )


def find_similar_products(
    products: DataFrame, floor: float = SIMILARITY_THRESHOLD, size: int | None = None
) -> DataFrame:
    """Return ``recs`` for each product that has a neighbor with cosine similarity above ``floor``.

    Without ``size``, lists hold all such neighbors sorted by id, and the output grows quadratically with the
    catalog. With ``size``, lists hold only the nearest neighbors, sorted by descending similarity.
    """
    vectors = _searchable_vectors(products, "product_id")
    return _matches_to_recs(
        find_matches(vectors, vectors, MatchRule(cosine=True, floor=floor, limit=size)),
        "product_id",
    )


def find_similar_pairs_approx(
    products: DataFrame, floor: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return product pairs with cosine similarity above ``floor``, in both directions, with about 96% recall."""
    return find_pairs_approx(_searchable_vectors(products, "product_id"), floor).toDF(
        "product_id", "similar_id", "score"
    )


def estimate_matrix_sizes(
    products: DataFrame, threshold_percents: Sequence[int] = (40, 50, 60, 70, 80, 90)
) -> DataFrame:
    """Estimate how many entries ``find_similar_products`` would return at each similarity threshold."""
    counts = estimate_pair_counts(
        _searchable_vectors(products, "product_id"),
        [percent / 100 for percent in threshold_percents],
    )
    percent = F.round(col("floor") * 100).cast("int")
    return counts.select(
        percent.alias("floor_percent"),
        col("n_vectors").alias("n_products"),
        "approx_pairs",
    )


def _predict_block(
    vectors: pa.Table, pair_batches: Iterator[pa.Table]
) -> Iterator[pa.RecordBatch]:
    users, products = (
        vectors.filter(pc.is_valid(vectors[id_column]))
        for id_column in USER_PRODUCT_KEY
    )
    dimensions = list(
        zip(
            to_padded_transpose(users["features"]),
            to_padded_transpose(products["features"]),
        )
    )
    for pairs in pair_batches:
        user_idx, product_idx = (
            lookup_indices(table[id_column], pairs[id_column])
            for table, id_column in zip((users, products), USER_PRODUCT_KEY)
        )
        scores = sum(
            (
                user_dim.take(user_idx) * product_dim.take(product_idx)
                for user_dim, product_dim in dimensions
            ),
            np.zeros(len(pairs)),
        )
        is_unknown = (user_idx == len(users)) | (product_idx == len(products))
        yield from pairs.append_column(
            "prediction", pa.array(scores, mask=is_unknown)
        ).to_batches(_BATCH_ROWS)


def _searchable_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    """Select ``id`` and ``features``, dropping zero vectors, which have no cosine similarity or positive prediction."""
    is_nonzero = (array_max("features") != 0) | (array_min("features") != 0)
    return vectors.filter(is_nonzero).select(
        col(id_column).alias("id"), col("features").cast("array<double>")
    )


def _matches_to_recs(matches: DataFrame, id_column: str) -> DataFrame:
    return matches.select(
        col("id").alias(id_column), col("matches").cast(RECS_TYPE).alias("recs")
    )

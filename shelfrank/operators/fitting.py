"""Fit a matrix factorization model to explicit ratings using alternating least squares (ALS).

The same solver is used for all data sizes. Unlike MLlib's ALS, it splits the ratings of hot users and products across
tasks and initializes factors from a hash of the seed and user id, so a given seed produces the same model regardless of
cluster or partitioning.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, xxhash64

from shelfrank.config import ModelParams
from shelfrank.operators.history import filter_usable_ratings
from shelfrank.operators.least_squares import RatingBlocks
from shelfrank.operators.model import FactorModel
from shelfrank.plans.limits import PACKED_BATCH_ROWS
from shelfrank.plans.parallel import side_by_side
from shelfrank.plans.skew import Skew
from shelfrank.plans.workspace import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
    removable_steps,
    short_lived_shuffles,
    short_lived_steps,
)
from shelfrank.tables import USER_PRODUCT_KEY

FACTOR_KINDS = ("user", "product")

# Iterations in one query plan reuse the ratings shuffle, but all their shuffled factors stay on disk until it completes.
_ITERATIONS_PER_PLAN = 2
# A large fit saturates the cores except between jobs. A second fit uses that idle time; more would only add disk usage.
_MAX_CONCURRENT_LARGE_FITS = 2


class TrainingSet:
    """The usable rows of a ratings table, with their row count and hot user and product keys."""

    def __init__(self, ratings: DataFrame) -> None:
        self.ratings = filter_usable_ratings(ratings)
        detect_skew = partial(Skew.of, self.ratings, *USER_PRODUCT_KEY)
        self.row_count, self.skew = side_by_side(
            ratings.sparkSession, self.ratings.count, detect_skew
        )

    def owners(self, kind: str) -> DataFrame:
        """Return the distinct user or product ids."""
        return self.ratings.select(f"{kind}_id").distinct()

    def fit(self, params: ModelParams) -> FactorModel:
        """Fit a model initialized from the seed. Both factor tables also include ``n_ratings``."""
        with short_lived_shuffles(self.ratings.sparkSession):
            return Alternation.of(
                self.ratings, self.row_count, self.skew, params
            ).from_seed()

    def fit_each(
        self,
        param_grid: Sequence[ModelParams],
        evaluate: Callable[[FactorModel], float | None],
    ) -> tuple[list[float | None], int, FactorModel]:
        """Fit and evaluate one model per parameter set. Returns all errors, the lowest error's index, and its model.

        The ratings are partitioned once and shared by all trials. A model is deleted from disk as soon as a better one
        is found, so disk usage does not grow with the grid size. Ties go to the lower index.
        """
        spark = self.ratings.sparkSession
        best_models = {}
        lock = Lock()

        def run_trial(als: Alternation, index: int) -> float | None:
            with removable_steps() as scratch:
                model = replace(als, params=param_grid[index]).from_seed()
            with short_lived_steps():
                error = evaluate(model)
            with lock:
                best_models[
                    math.inf if error is None or math.isnan(error) else error, index
                ] = (model, scratch)
                if len(best_models) > 1:
                    _, evicted_scratch = best_models.pop(max(best_models))
                    evicted_scratch.close()
            return error

        with short_lived_shuffles(spark):
            als = Alternation.of(self.ratings, self.row_count, self.skew, param_grid[0])
            run_parallel = (
                partial(side_by_side, at_once=_MAX_CONCURRENT_LARGE_FITS)
                if als.is_large
                else side_by_side
            )
            errors = run_parallel(
                spark,
                *(partial(run_trial, als, index) for index in range(len(param_grid))),
            )
        (_, best_index), (model, _) = best_models.popitem()
        return errors, best_index, model


@dataclass(frozen=True)
class Alternation:
    """The user and product update steps of an ALS iteration, computed in double precision.

    Small fits chain the steps through shuffles, which minimizes the number of jobs but stores a copy of each factor
    vector on disk for every block that needs it. When ``is_large`` is set, each step materializes its factors and the
    blocks read them from storage.
    """

    by_user: RatingBlocks
    by_product: RatingBlocks
    params: ModelParams
    is_large: bool

    @classmethod
    def of(
        cls, ratings: DataFrame, row_count: int, skew: Skew, params: ModelParams
    ) -> "Alternation":
        """Partition about ``row_count`` usable ratings into user and product blocks for reuse across iterations."""
        block_builders = (
            RatingBlocks.of(ratings, key_col, row_count, skew).materialized
            for key_col in USER_PRODUCT_KEY
        )
        is_large = row_count > PACKED_BATCH_ROWS.of(ratings.sparkSession)
        # Build large sides sequentially: one saturates the cores, and its shuffle files can be deleted before the next.
        return cls(
            *side_by_side(
                ratings.sparkSession, *block_builders, at_once=1 if is_large else 2
            ),
            params,
            is_large,
        )

    def fit_users(self, product_factors: DataFrame) -> DataFrame:
        """Solve for the user factors with the product factors held fixed."""
        return self._fit(self.by_user, product_factors)

    def fit_products(self, user_factors: DataFrame) -> DataFrame:
        """Solve for the product factors with the user factors held fixed. Includes the residual ``squared_error``."""
        return self._fit(self.by_product, user_factors)

    def from_seed(self) -> FactorModel:
        """Run all iterations starting from pseudo-random user factors. Only the last plan's scratch tables are kept.

        Users are fitted last, so their factors are derived from the product factors just like those of folded-in users.
        """
        init_values = [
            xxhash64("user_id", lit(self.params.seed), lit(i)) / 2.0**64
            for i in range(self.params.rank)
        ]
        users = self.by_product.routes.withColumn("features", array(*init_values))
        checkpointer = IterationCheckpointer()
        if self.is_large:
            for _ in range(self.params.iterations):
                with checkpointer.next_step():
                    products = self.fit_products(users)
                    checkpointer.drop_earlier()
                    users = self.fit_users(products)
        else:
            for remaining in reversed(range(self.params.iterations)):
                products = self.by_product.relay(users, self.params)
                if remaining % _ITERATIONS_PER_PLAN == 0:
                    with checkpointer.next_step():
                        products = materialize(products)
                users = self.by_user.relay(products, self.params)
            users = materialize(users.drop("blocks"))
        return FactorModel(
            users.drop("blocks"), products.drop("blocks"), self.params.rank
        )

    def _fit(self, blocks: RatingBlocks, fixed_factors: DataFrame) -> DataFrame:
        if not self.is_large:
            return blocks.fit(fixed_factors, self.params)
        # Factors produced by the previous update step are already materialized with their ``blocks`` column.
        if "blocks" not in fixed_factors.columns:
            fixed_factors = materialize(
                blocks.routes.join(
                    fixed_factors.select(blocks.other, "features"), blocks.other
                )
            )
        return blocks.relay_written(fixed_factors, self.params)


def fold_in_users(
    ratings: DataFrame,
    model: FactorModel,
    regularization: float = ModelParams.regularization,
) -> DataFrame:
    """Compute ``n_ratings`` and ``features`` for users not in the model, holding its product factors fixed."""
    usable_ratings = filter_usable_ratings(ratings)
    skew = Skew.of(usable_ratings, *USER_PRODUCT_KEY)
    new_user_ratings, metrics = materialize_with_metrics(
        skew.lookup(
            usable_ratings, model.users.select("user_id"), "user_id", "left_anti"
        )
    )
    blocks = RatingBlocks.of(new_user_ratings, "user_id", metrics["rows"], skew)
    params = ModelParams(rank=model.rank, regularization=regularization)
    return blocks.fit(model.products, params).select("user_id", "n_ratings", "features")

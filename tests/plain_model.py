"""NumPy reference implementation of alternating least squares (ALS), used to verify the Spark jobs."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Row

from shelfrank.queries.common_sql import PRODUCT_VECTORS, USABLE_RATINGS
from tests.support import run_sql

Vectors = dict[int, np.ndarray]


def load_ratings(data_dir: str, source: str = USABLE_RATINGS) -> pd.DataFrame:
    """Load the usable ratings from ``data_dir``, or the rows of another SQL source."""
    return run_sql(data_dir, f"FROM {source}").to_pandas()


def load_product_vectors(data_dir: str) -> Vectors:
    """Load the valid product factor vectors from ``data_dir``."""
    rows = run_sql(data_dir, f"FROM {PRODUCT_VECTORS}").to_pylist()
    return {row["product_id"]: np.array(row["features"]) for row in rows}


def extract_model_vectors(model_rows: list[Row]) -> list[Vectors]:
    """Split model rows into user vectors and product vectors."""
    kinds = ("user", "product")
    return [
        {
            row["owner_id"]: np.array(row["features"])
            for row in model_rows
            if row["kind"] == kind
        }
        for kind in kinds
    ]


def solve_least_squares(
    ratings: pd.DataFrame,
    id_col: str,
    fixed_factors: Vectors,
    regularization: float = 0.01,
) -> Vectors:
    """Solve one regularized least-squares problem per ID in ``id_col``, holding the other side's factors fixed."""
    other_col = "product_id" if id_col == "user_id" else "user_id"
    factors = {}
    for entity_id, rows in ratings[ratings[other_col].isin(fixed_factors)].groupby(
        id_col
    ):
        design_matrix = np.array(
            [fixed_factors[other_id] for other_id in rows[other_col]]
        )
        penalty = np.sqrt(regularization * len(rows)) * np.eye(design_matrix.shape[1])
        factors[entity_id] = np.linalg.lstsq(
            np.vstack([design_matrix, penalty]),
            [*rows["rating"], *np.zeros(len(penalty))],
        )[0]
    return factors


def compute_training_rmse(
    ratings: pd.DataFrame, users: Vectors, products: Vectors
) -> float:
    """Return the root mean squared error of the dot-product predictions."""
    predictions = [
        users[user] @ products[product]
        for user, product in zip(ratings["user_id"], ratings["product_id"])
    ]
    return float(np.sqrt(np.mean((ratings["rating"] - predictions) ** 2)))


def run_als_iterations(
    data_dir: str, count: int
) -> Iterator[tuple[Vectors, Vectors, float]]:
    """Yield user vectors, product vectors and RMSE after each iteration, starting from the stored product vectors."""
    ratings = load_ratings(data_dir)
    products = load_product_vectors(data_dir)
    ratings = ratings[ratings["product_id"].isin(products)]
    for _ in range(count):
        users = solve_least_squares(ratings, "user_id", products)
        products = solve_least_squares(ratings, "product_id", users)
        yield users, products, compute_training_rmse(ratings, users, products)


def to_weight_rows(vectors: Vectors) -> list[tuple[int, int, float]]:
    """Explode vectors into (ID, 1-based position, weight) rows."""
    return [
        (int(entity_id), *entry)
        for entity_id, vector in vectors.items()
        for entry in enumerate(vector.tolist(), start=1)
    ]


def compute_user_weight_rows(
    ratings: pd.DataFrame, products: Vectors
) -> list[tuple[int, int, float, int]]:
    """Fit user vectors and return their ``to_weight_rows`` output, appending each user's training rating count."""
    counts = (
        ratings["user_id"][ratings["product_id"].isin(products)]
        .value_counts()
        .to_dict()
    )
    return [
        (*row, counts[row[0]])
        for row in to_weight_rows(solve_least_squares(ratings, "user_id", products))
    ]


def assert_vectors_close(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-8
) -> None:
    """Assert that the IDs match and the vectors are element-wise equal within ``tolerance``."""
    assert actual.keys() == expected.keys()
    assert (
        max(
            np.abs(actual[entity_id] - expected[entity_id]).max()
            for entity_id in actual
        )
        <= tolerance
    )

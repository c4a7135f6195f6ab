"""Vector arithmetic on array columns, in double precision.

Sums are unrolled because Spark applies codegen to plain arithmetic but interprets higher-order functions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt, try_divide


def is_valid_vector(col_name: str, rank: int) -> Column:
    """Return whether the column holds exactly ``rank`` finite numbers."""
    finite_checks = [
        f"abs(get({col_name}, {i})) < double('infinity')" for i in range(rank)
    ]
    return expr(" AND ".join([f"size({col_name}) = {rank}", *finite_checks]))


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two vector columns, or null if either is null."""
    return expr(
        " + ".join(f"double({left}[{i}]) * double({right}[{i}])" for i in range(rank))
    )


def l2_norm(col_name: str, rank: int) -> Column:
    """Return the Euclidean norm of a vector column."""
    return sqrt(dot(col_name, col_name, rank))


def cosine(left: str, right: str, rank: int) -> Column:
    """Return the cosine similarity of two vector columns, or null if either is null or a zero vector."""
    return try_divide(
        dot(left, right, rank), l2_norm(left, rank) * l2_norm(right, rank)
    )

"""Business parameters for the recommendation lists, and their defaults."""

from dataclasses import dataclass

RECOMMENDATION_LIST_SIZE = 20  # length of a user's recommendations, a popularity list or a nearest-neighbor list
PREDICTION_THRESHOLD = (
    0.0  # a product is recommended only if its predicted rating is above this
)
SIMILARITY_THRESHOLD = (
    0.6  # two products are similar if their cosine similarity is above this
)
LIKE_THRESHOLD = 3.0  # a rating above this is a like, any other a dislike
RATING_SCALE = (1.0, 5.0)
BATCH_INTERVAL = "2 seconds"  # micro-batch trigger interval for streaming jobs


@dataclass(frozen=True)
class ModelParams:
    """Factor model hyperparameters. ``regularization`` is scaled by each user's or product's rating count."""

    rank: int = 10
    iterations: int = 10
    regularization: float = 0.01
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or not self.regularization > 0:
            raise ValueError(
                f"rank, iterations and regularization must be positive: {self}"
            )


@dataclass(frozen=True)
class LiveParams:
    """Parameters for computing live recommendations from a user's latest rating."""

    candidate_count: int = 20  # number of similar, unrated products to score
    recent_count: int = 21  # number of recent ratings to score the candidates against
    evidence_floor: float = (
        0.4  # a recent product affects a candidate's score if their similarity is above this
    )
    like_above: float = LIKE_THRESHOLD
    log_base: float = 10.0  # dampens the bonus for likes and the penalty for dislikes

"""Requests: rows with a user and a product, such as live ratings, that drive lookups against stored tables."""

from functools import cached_property

from pyspark.sql import DataFrame

from shelfrank.plans.lookup import IdSet, materialize_with_count, is_handful
from shelfrank.plans.ranking import get_latest_rows
from shelfrank.plans.skew import Skew
from shelfrank.tables import USER_PRODUCT_KEY


class Requests:
    """At most ``count`` rows that are cheap to rescan, each with a ``user_id`` and a ``product_id``.

    The input can range from a small micro-batch to a full message log, so ``count`` determines the join strategy.
    """

    def __init__(self, rows: DataFrame, count: int) -> None:
        self.rows, self.count = rows, count

    @classmethod
    def of(cls, rows: DataFrame, max_rows: int | None = None) -> "Requests":
        """Materialize and count the rows once."""
        return cls(*materialize_with_count(rows, max_rows))

    def part(self, rows: DataFrame, users: IdSet, skew: Skew) -> "Requests":
        """Wrap a subset of the rows, reusing the given ``users`` and ``skew`` to avoid another scan."""
        subset = Requests(rows, self.count)
        subset.users, subset.skew = users, skew
        return subset

    @cached_property
    def skew(self) -> Skew:
        """The hot keys among users, products and (user, product) pairs."""
        return Skew.of(
            self.rows, *USER_PRODUCT_KEY, USER_PRODUCT_KEY, row_count=self.count
        )

    @cached_property
    def users(self) -> IdSet:
        """The user ids in the requests."""
        return IdSet(self.rows.select("user_id"), self.count)

    @cached_property
    def products(self) -> IdSet:
        """The product ids in the requests."""
        return IdSet(self.rows.select("product_id"), self.count)


def get_latest_messages(ratings: DataFrame, max_rows: int | None = None) -> Requests:
    """Return each user's latest live rating, ordered by ``message_id``."""
    messages = ratings.select(*USER_PRODUCT_KEY, "message_id", "received_at")
    messages = (
        messages.coalesce(1)
        if is_handful(messages.sparkSession, max_rows)
        else messages
    )
    return Requests.of(get_latest_rows(messages, ["user_id"], ["message_id"]), max_rows)

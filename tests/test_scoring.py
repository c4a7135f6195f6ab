"""Tests for the live scoring rule, using hand-computed examples."""

import math

import pytest

from shelfrank import tables
from shelfrank.plans import limits
from shelfrank.queries import scoring, scoring_sql
from tests.support import assert_matches_sql, assert_same_rows, settings

LONG_LISTS_CONF = {limits.SCANNED_ENTRIES.setting: 0}
PAIRS_SCHEMA = "user_id bigint, product_id bigint"
RECENTS_SCHEMA = (
    "user_id bigint, recents array<struct<product_id: bigint, rating: double>>"
)

NEIGHBOR_ROWS = [
    # Product 13 is already rated, 14 loses the tie-break to 12, and duplicate 15 resolves to its last finite score.
    (
        1,
        [
            (15, 0.99),
            (14, 0.7),
            (13, 0.95),
            (12, 0.7),
            (11, 0.8),
            (10, 0.9),
            (15, 0.1),
            (15, math.nan),
            None,
        ],
    ),
    (10, [(20, 0.5), (21, 0.8), (22, 0.4)]),
    (11, [(21, 0.9), (22, 0.6)]),
    (12, [(20, 0.4)]),
    (13, [(20, 1.0)]),
    (14, [(20, 1.0)]),
    (15, [(20, 1.0)]),
]


def test_pairwise_join_of_long_lists_matches_sql_scores(spark, odd_dir, as_if_huge):
    with settings(spark, LONG_LISTS_CONF):
        assert_matches_sql(
            scoring.score_messages(spark, odd_dir), odd_dir, scoring_sql.SCORE_MESSAGES
        )

"""Test that vector search skips the targets excluded for each query."""

from shelfrank.operators.search.block import MatchRule
from shelfrank.operators.search.exact import find_matches
from tests.support import assert_same_rows


def test_duplicate_exclusions_do_not_shuffle_on_target_id(spark, capsys):
    vectors = spark.range(1, 4).selectExpr("id", "array(double(id)) AS features")
    exclusions = spark.createDataFrame(
        [(1, 3), (1, 3), (2, 3), (2, 2), (3, 99)], "id bigint, target_id bigint"
    )
    matches = find_matches(
        vectors, vectors, MatchRule(cosine=False, floor=0.0, limit=1), exclusions
    )

    matches.explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any("target_id" in line for line in shuffles)
    assert_same_rows(matches, [(1, [(2, 2.0)]), (2, [(1, 2.0)]), (3, [(3, 9.0)])])

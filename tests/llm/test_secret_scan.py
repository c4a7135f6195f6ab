"""Test indexed secret scans against brute-force rule matching in Python. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import queries
from shelfrank.llm.trigram_query import AllOf, build_trigram_query

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TEST" * 4
REGEX_ATOMS = ["a", "Bc", "abc", "[ab]", "[a-g]", "[^a]", ".", "é"]
TEXT_FRAGMENTS = [
    *(
        "token",
        "TOKEN",
        "Api_Key",
        "apikey",
        "passwd",
        "ſecret",
        "=",
        ": ",
        " = '",
        '"',
        "abc",
        "abcdefgh",
        " ",
        "\n",
    ),
    *(
        "😀",
        "é",
        HEX,
        HEX[:23],
        ACCESS,
        ACCESS[:-1],
        "ghp_" + "t" * 36,
        "xoxb-" + "1" * 10,
        "Bearer ",
        "x://me:word@",
    ),
    *("-----BEGIN TEST PRIVATE KEY-----", ".".join(["eyJ" + "t" * 8] * 3)),
]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(subquery, text) for subquery in query.parts
    )


def _compound_regex_strategy(parts):
    quantified = st.tuples(parts, st.sampled_from(["?", "*", "+", "{2}", "{0,2}"])).map(
        lambda p: f"(?:{p[0]}){p[1]}"
    )
    part_lists = st.lists(parts, min_size=2, max_size=4)
    return (
        quantified
        | part_lists.map("".join)
        | part_lists.map(lambda choices: f"({'|'.join(choices)})")
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.recursive(st.sampled_from(REGEX_ATOMS), _compound_regex_strategy, max_leaves=8),
    st.data(),
)
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcdefgBé")),
    )

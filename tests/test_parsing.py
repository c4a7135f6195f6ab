"""Tests for field parsing, line parsing and month labels. The malformed inputs are synthetic."""

import math
import re
from datetime import UTC, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from shelfrank.functions.months import (
    previous_year_month,
    to_year_month,
    register_month_functions,
)
from shelfrank.functions.text import parse_labels, to_decimal, to_integer
from shelfrank.functions.vectors import cosine, dot, is_valid_vector
from shelfrank.operators.parsing import (
    LEGACY_RATING_FORMAT,
    MESSAGE_FORMAT,
    PRODUCT_FORMAT,
    RATING_FORMAT,
    parse,
)

PADDING_CHARS = "".join(map(chr, range(0x21)))


def reference_parse_integer(text):
    is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_valid else None


def reference_parse_decimal(text):
    is_valid = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ) and math.isfinite(float(text))
    return float(text) if is_valid else None


def parse_texts(spark, layout, texts, strict=False):
    lines_df = spark.createDataFrame(
        [(text,) for text in texts], f"{layout.text_column} string"
    )
    return {
        row[layout.text_column]: row
        for row in parse(lines_df, layout, strict).collect()
    }


NUMBER_LIKE_STRINGS = st.one_of(
    st.text("0123456789+-.eEdfx \t\x00\x7f ٧", max_size=6),
    st.integers(-(2**63) - 2, 2**63 + 2).map(str),
    st.floats().map(repr),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(NUMBER_LIKE_STRINGS, min_size=150, max_size=150))
def test_number_parsing_matches_python_reference(spark, texts):
    text_col = col("text")
    columns = [
        convert(text_col, padded)
        for padded in (False, True)
        for convert in (to_integer, to_decimal)
    ]
    for field, *actual in (
        spark.createDataFrame([(t,) for t in texts], "text string")
        .select(text_col, *columns)
        .collect()
    ):
        trimmed = field.strip(PADDING_CHARS)
        assert actual == [
            reference_parse_integer(field),
            reference_parse_decimal(field),
            reference_parse_integer(trimmed),
            reference_parse_decimal(trimmed),
        ]


def test_product_line_parses_to_five_trimmed_fields_and_preserves_quotes(spark):
    line = '\t4 ^ "a ""b"" c" ^x^y^u^c|d^^extra'
    row = parse_texts(spark, PRODUCT_FORMAT, [line])[line]
    assert [row[name] for name in PRODUCT_FORMAT.names] == [
        4,
        '"a ""b"" c" ',
        "u",
        "c|d",
        "",
    ]


@pytest.mark.parametrize(
    ("layout", "strict", "outcomes"),
    [
        (
            PRODUCT_FORMAT,
            False,
            {
                "2^n^x^y^u^c^": "ok",
                "3^n^x": "too_few_fields",
                "^^^^^^": "bad_product",
                " ": "empty",
            },
        ),
        (
            PRODUCT_FORMAT,
            True,
            {
                "2^n^x^y^u^c^": "too_few_fields",
                "2^n^x^y^u^c^ ": "ok",
                " ": "too_few_fields",
            },
        ),
        (
            RATING_FORMAT,
            False,
            {
                "x,y,z,w": "bad_user",
                "1,5.0,3,4": "bad_product",
                "1,2,NaN,": "bad_rating",
            },
        ),
        (
            RATING_FORMAT,
            False,
            {" +7 ,007,4e0,-1,more": "ok", "1,2,3,2024-01-01": "bad_time", "": "empty"},
        ),
        (
            LEGACY_RATING_FORMAT,
            False,
            {
                "1::2::3::4": "ok",
                "1:::2::3::4": "bad_product",
                "1,2,3,4": "too_few_fields",
            },
        ),
        (
            MESSAGE_FORMAT,
            False,
            {
                "1|2|3|4|": "ok",
                "1|2|3|4 ": "bad_time",
                " ": "too_few_fields",
                None: "empty",
            },
        ),
    ],
)
def test_outcome_reports_first_validation_error(spark, layout, strict, outcomes):
    assert {
        text: row["outcome"]
        for text, row in parse_texts(spark, layout, outcomes, strict).items()
    } == outcomes


def test_labels_are_trimmed_and_deduplicated(spark):
    assert spark.range(1).select(parse_labels(lit(" a|A||a\t|b "))).first()[0] == [
        "a",
        "A",
        "b",
    ]


def test_month_labels_at_year_boundary(spark):
    def to_epoch_seconds(*date_parts):
        return int(datetime(*date_parts, tzinfo=UTC).timestamp())

    expected = {
        to_epoch_seconds(2021, 12, 25, 23, 59, 59): (
            202112,
            202111,
            "202112",
            "202112",
        ),
        to_epoch_seconds(2021, 12, 26): (202112, 202111, "202112", "202212"),
        to_epoch_seconds(2022, 1, 1): (202201, 202112, "202201", "202201"),
        to_epoch_seconds(9999, 12, 31, 23, 59, 59): (999912, 999911, "999912", None),
        to_epoch_seconds(2022, 1, 1) * 1000: (None,) * 4,
        -1: (None,) * 4,
        None: (None,) * 4,
    }
    register_month_functions(spark)
    timestamps_df = spark.createDataFrame(
        [(timestamp,) for timestamp in expected], "t bigint"
    )
    month_col = to_year_month("t")
    result_df = timestamps_df.select(
        "t",
        month_col,
        previous_year_month(month_col),
        expr("calendar_month(t)"),
        expr("week_year_month(t)"),
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


def test_vector_functions_handle_zero_and_invalid_vectors(spark):
    df = spark.createDataFrame(
        [([3.0, 4.0], [4.0, 3.0]), ([0.0, 0.0], [1.0, 1.0])],
        "a array<float>, b array<float>",
    )
    assert df.select(dot("a", "b", 2), cosine("a", "b", 2)).collect() == [
        (24.0, 0.96),
        (0.0, None),
    ]
    invalid_rows = [
        ([1.0],),
        ([1.0, 1.0, 1.0],),
        ([1.0, None],),
        ([1.0, math.nan],),
        ([1.0, -math.inf],),
        (None,),
    ]
    assert (
        spark.createDataFrame(invalid_rows, "a array<float>")
        .filter(is_valid_vector("a", 2))
        .isEmpty()
    )

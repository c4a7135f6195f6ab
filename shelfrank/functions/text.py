"""Strict parsing of text fields. Invalid values become null instead of raising an error."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    lit,
    split,
    transform,
    when,
)

from shelfrank.functions.numbers import finite_or_null

# Padding is any character up to U+0020. Non-breaking and full-width spaces are preserved.
_PADDING_CHARS = "".join(map(chr, range(0x21)))
_PADDING_PATTERN = r"[\x00-\x20]*+"
# Spark's casts always ignore padding and also accept "NaN", "4d" and hexadecimal, so validate the format first.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def trim(text: Column | str) -> Column:
    """Strip spaces and control characters from both ends."""
    return btrim(text, lit(_PADDING_CHARS))


def split_fields(
    text: Column | str, separator: str, max_splits: int | None = None
) -> Column:
    """Split on a literal separator, keeping empty fields. Text after the first ``max_splits`` fields is left unsplit."""
    return split(
        text, re.escape(separator), -1 if max_splits is None else max_splits + 1
    )


def to_text(text: Column, padded: bool = False) -> Column:
    """Return the text, trimmed if ``padded`` is set."""
    return trim(text) if padded else text


def to_integer(text: Column, padded: bool = False) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    return when(
        _matches_pattern(text, _INTEGER_PATTERN, padded), text.try_cast("bigint")
    )


def to_decimal(text: Column, padded: bool = False) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent. Adding zero normalizes ``-0`` to ``0``."""
    return when(
        _matches_pattern(text, _DECIMAL_PATTERN, padded),
        finite_or_null(text.try_cast("double")) + 0.0,
    )


def parse_labels(text: Column | str) -> Column:
    """Parse a ``|``-delimited list into distinct, trimmed, non-empty labels."""
    return array_remove(array_distinct(transform(split_fields(text, "|"), trim)), "")


def _matches_pattern(text: Column, pattern: str, padded: bool) -> Column:
    padding = _PADDING_PATTERN if padded else ""
    return text.rlike(rf"\A{padding}{pattern}{padding}\z")

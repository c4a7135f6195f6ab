"""Parse delimited text lines into typed records, with a rejection reason for every malformed line.

Separators are matched literally, with no quoting or backslash escaping. The same plans serve batch and streaming input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    rtrim,
    size,
    when,
)

from shelfrank.functions.text import split_fields, to_decimal, to_integer, to_text
from shelfrank.plans.shaping import evaluate_once

STATUS_OK = "ok"
STATUS_EMPTY = "empty"


@dataclass(frozen=True)
class Field:
    """A field to extract. If ``fault`` is set and ``convert`` returns null, the line is rejected with that reason."""

    name: str
    position: int
    convert: Callable[[Column, bool], Column] = to_text
    fault: str | None = None


@dataclass(frozen=True)
class LineFormat:
    """The schema of a delimited line. Any fields after the last declared one are ignored."""

    source_name: str
    separator: str
    fields: tuple[Field, ...]
    text_column: str = "line_text"
    padded: bool = True  # whether fields may have leading or trailing padding

    @property
    def width(self) -> int:
        """The minimum number of fields a line must have."""
        return max(field.position for field in self.fields) + 1

    @property
    def names(self) -> list[str]:
        """The column names of a parsed record."""
        return [field.name for field in self.fields]


_RATING_FIELDS = (
    Field("user_id", 0, to_integer, "bad_user"),
    Field("product_id", 1, to_integer, "bad_product"),
    Field("rating", 2, to_decimal, "bad_rating"),
    Field("rated_at", 3, to_integer, "bad_time"),
)

# product id^name^category ids^external code^image URL^categories^tags
PRODUCT_FORMAT = LineFormat(
    "product_lines",
    "^",
    (
        Field("product_id", 0, to_integer, "bad_product"),
        Field("product_name", 1),
        Field("image_url", 4),
        Field("categories", 5),
        Field("tags", 6),
    ),
)
RATING_FORMAT = LineFormat("rating_lines", ",", _RATING_FIELDS)
LEGACY_RATING_FORMAT = LineFormat("legacy_rating_lines", "::", _RATING_FIELDS)
MESSAGE_FORMAT = LineFormat(
    "rating_messages", "|", _RATING_FIELDS, text_column="payload", padded=False
)
RECENT_ENTRY_FORMAT = LineFormat(
    "recent_lists",
    ":",
    (
        Field("product_id", 0, to_integer, "bad_product"),
        Field("rating", 1, to_decimal, "bad_rating"),
    ),
    text_column="entry",
)


def parse(lines: DataFrame, line_format: LineFormat, strict: bool = False) -> DataFrame:
    """Parse each line, adding the fields of ``line_format`` and an ``outcome`` column.

    The outcome is ``ok``, ``empty``, ``too_few_fields`` or the ``fault`` of the first invalid field. Field values
    are only meaningful when it is ``ok``. With ``strict``, only zero-length lines are empty, and trailing empty
    fields count as missing.
    """
    text = coalesce(line_format.text_column, lit(""))
    parts = col("parts")
    is_empty = to_text(text, line_format.padded and not strict) == ""
    outcome = when(
        col("short"), when(is_empty, STATUS_EMPTY).otherwise("too_few_fields")
    )
    for field in line_format.fields:
        if field.fault:
            outcome = outcome.when(isnull(field.name), field.fault)

    text_to_split = rtrim(text, lit(line_format.separator)) if strict else text
    field_columns = [
        field.convert(get(parts, field.position), line_format.padded).alias(field.name)
        for field in line_format.fields
    ]
    split_lines = lines.withColumn(
        "parts", split_fields(text_to_split, line_format.separator, line_format.width)
    )
    typed_lines = evaluate_once(
        split_lines, *field_columns, (size(parts) < line_format.width).alias("short")
    )
    return typed_lines.select(
        *lines.columns,
        *line_format.names,
        outcome.otherwise(STATUS_OK).alias("outcome")
    )


def is_ok() -> Column:
    """Return a predicate that is true for successfully parsed lines."""
    return col("outcome") == STATUS_OK


def is_rejected() -> Column:
    """Return a predicate that is true for non-empty lines that failed to parse."""
    return ~col("outcome").isin(STATUS_OK, STATUS_EMPTY)


def rejected_lines(parsed: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the rejected lines with their raw text, source and rejection reason."""
    source = lit(line_format.source_name).alias("source_name")
    reason = col("outcome").alias("reason")
    return parsed.filter(is_rejected()).select(
        source, "file_path", "file_name", "line_id", reason, "line_text"
    )


def summarize_file_outcomes(parsed: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return each file's total, blank, rejected and loaded line counts, and the id of its first rejected line."""
    return parsed.groupBy(
        lit(line_format.source_name).alias("source_name"), "file_path", "file_name"
    ).agg(
        count("*").alias("n_lines"),
        count_if(col("outcome") == STATUS_EMPTY).alias("n_blank"),
        count_if(is_rejected()).alias("n_rejected"),
        count_if(is_ok()).alias("n_loaded"),
        F.min(when(is_rejected(), col("line_id"))).alias("first_rejected_line_id"),
    )


def parse_valid_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and return the ratings from the valid ones."""
    return (
        parse(messages, MESSAGE_FORMAT)
        .filter(is_ok())
        .select("message_id", "received_at", *MESSAGE_FORMAT.names)
    )

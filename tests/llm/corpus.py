"""Synthetic test documents, some of them deliberately malformed."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "identity",
        "group",
        "position",
        "size",
        "block",
        "bit",
        "key",
        "keys",
        "host",
        "fingerprint",
        "kept",
    ),
    *(
        "spans",
        "start",
        "shard",
        "part",
        "event",
        "copies",
        "score",
        "item_id",
        "measures",
        "dotted.name",
    ),
)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnoprstuw"
) -> str:
    """Generate random words, drawing about a third of them from a small set of common words."""
    rng = random.Random(seed)
    common_words = [alphabet[i : i + 2] for i in range(8)]

    def generate_word() -> str:
        return (
            rng.choice(common_words)
            if rng.random() < 1 / 3
            else "".join(rng.choices(alphabet, k=4))
        )

    return " ".join(generate_word() for _ in range(n_words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank, Unicode and very long texts, int64 limits and duplicates."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "123 456 !!! <|endoftext|> \x7f a\x7fb \x00",
        "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301x no\u00a0break\u2003wide\x1cfile\x85next it's 书本 😀😀",
        "same line\nsame line\n \n \nsame line\r\nother # | line\nsame line",
        "spam " * 5000,
        "x" * 100_000,
        generate_text(1, 60_000),
        *(generate_text(seed, 40 + seed) for seed in range(2, 22)),
    ]
    rows = [
        (3 * i - 9, text, ("aa", None)[i % 2], ("b", "a", None, "", "é")[i % 5])
        for i, text in enumerate(texts)
    ]
    duplicate_row = (500, generate_text(30, 50), "aa", "a")
    tied_rows = [
        (501, generate_text(31, 50), "aa", "a"),
        (501, generate_text(32, 50), "aa", "b"),
        (502, generate_text(2, 42), "aa", "b"),
    ]
    null_id_rows = [
        (None, generate_text(33, 50), "aa", "a"),
        (None, generate_text(3, 43), None, "a"),
        (None, None, None, None),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *tied_rows,
        *null_id_rows,
        (2**63 - 1, generate_text(34, 30), "aa", "b"),
        (-(2**63), "é", "aa", "b"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns, to catch name collisions."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")

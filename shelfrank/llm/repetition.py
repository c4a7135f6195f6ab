"""Quality filters for repetitive documents, based on a suffix array over each document's words.

The suffix array finds repeats of every length at once, whereas fixed n-gram rules cover only a few lengths. Documents
are evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from shelfrank.llm.suffix_array import find_maximal_repeats, merge_spans
from shelfrank.llm.tasks import make_text_udf
from shelfrank.operators.arrays import to_list_array

# Characters that indicate markup or decoration rather than content.
_SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, covered_fraction double, longest_repeat bigint, "
    "repeat_spans array<struct<start:bigint,end:bigint>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. Lengths are in words, delimited by ASCII whitespace."""

    # Base rules: reject documents that are too short or have too many words in duplicated windows.
    min_words: int = 20
    window: int = 8
    max_window_percent: int = 30
    # Shorter repeats are normal in natural language and are ignored.
    min_repeat: int = 4
    # Maximum fraction of word characters that repeats may cover.
    max_covered_fraction: float = 0.3
    # The longest repeat is limited to this many words or this fraction of all words, whichever is greater.
    free_repeat: int = 50
    max_repeat_fraction: float = 0.125


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and the filter result for each row of ``docs`` (``doc_id``, ``text``).

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points, and the characters ``#*$%&|<>``.
    - ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts the words in repeats of ``window`` words or more, including first occurrences.
    - ``repeat_spans`` is the union of the repeats of ``min_repeat`` words or more, as end-exclusive word offsets.
      The spans cover ``covered_fraction`` of ``word_chars``. Occurrences may overlap.
    - ``longest_repeat`` is the length of the longest word sequence that occurs at least twice.
    - ``base_failed`` is true if any base rule fails, and ``kept`` is true if all rules pass.

    Null text is treated as empty: all metrics are zero and it fails as too short. Duplicate rows are preserved.
    """
    return docs.select("doc_id", _metrics_column(rules).alias("measures")).select(
        "doc_id", "measures.*"
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that ``measure_repetition`` marks as ``kept``, with all their columns."""
    return docs.filter(_metrics_column(rules)["kept"])


def _metrics_column(rules: RepetitionRules) -> Column:
    return make_text_udf(lambda texts: measure_texts(texts, rules), _METRICS_SCHEMA)(
        "text"
    )


def measure_texts(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    """Compute repetition metrics for a batch of texts using one shared suffix array."""
    word_ids, word_lengths, text_indices = _words(texts)
    token_counts = np.bincount(text_indices)
    n_words = token_counts - 1
    text_starts = np.cumsum(token_counts) - token_counts
    char_offsets = np.append(0, np.cumsum(word_lengths))
    word_chars = char_offsets[text_starts + n_words] - char_offsets[text_starts]

    # Map the same word to a different symbol in each text so that repeats never match across texts.
    starts, lengths = find_maximal_repeats(
        text_indices * (word_ids.max() + 1) + word_ids
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], lengths)

    def merge_repeats(min_length: int) -> tuple[np.ndarray, np.ndarray]:
        return merge_spans(
            starts[lengths >= min_length], (starts + lengths)[lengths >= min_length]
        )

    span_starts, span_ends = merge_repeats(rules.window)
    n_repeat_words = np.bincount(
        text_indices[span_starts], span_ends - span_starts, len(texts)
    ).astype(np.int64)
    span_starts, span_ends = merge_repeats(rules.min_repeat)
    covered_chars = np.bincount(
        text_indices[span_starts],
        char_offsets[span_ends] - char_offsets[span_starts],
        len(texts),
    )
    covered_fraction = covered_chars / np.maximum(word_chars, 1)
    offset = text_starts[text_indices[span_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts - offset, span_ends - offset], ["start", "end"]
    )

    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_window_percent * n_words
    )
    repeat_too_long = longest_repeat > np.maximum(
        rules.free_repeat, rules.max_repeat_fraction * n_words
    )
    encoded = texts.cast(pa.binary()).to_pylist()
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~(
            base_failed
            | repeat_too_long
            | (covered_fraction > rules.max_covered_fraction)
        ),
        "covered_fraction": covered_fraction,
        "longest_repeat": longest_repeat,
        "repeat_spans": to_list_array(
            spans, np.bincount(text_indices[span_starts], minlength=len(texts))
        ),
    }
    return pa.record_batch(metrics).to_struct_array()


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id, length and text index of every word. Each text ends with an empty sentinel word with id 0."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[ids]
    non_empty = lengths > 0
    text_indices = pc.list_parent_indices(tokens).to_numpy()[non_empty]
    all_text_indices = np.arange(len(texts))
    ends = np.searchsorted(text_indices, all_text_indices, side="right")
    return (
        np.insert(ids[non_empty] + 1, ends, 0),
        np.insert(lengths[non_empty], ends, 0),
        np.insert(text_indices, ends, all_text_indices),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))

"""Test suffix arrays against naive sorting and repetition metrics against brute-force n-gram counts."""

import os
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import queries
from shelfrank.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
    measure_texts,
)
from shelfrank.llm.suffix_array import build_suffix_array
from tests.llm.corpus import make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def find_repeated_positions(words, ngram_size):
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        i + j
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for j in range(ngram_size)
    }


def reference_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_count, symbol_count = len(find_repeated_positions(words, 8)), len(
        re.findall("[#*$%&|<>]", text or "")
    )
    failed = len(words) < 20 or 100 * repeated_count > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        failed,
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_matches_naive_sort(symbols):
    suffixes = sorted([*symbols, 0][start:] for start in range(len(symbols) + 1))
    suffix_array, lcp_array = build_suffix_array(np.array([*symbols, 0]))
    assert suffix_array.tolist() == [
        len(symbols) + 1 - len(suffix) for suffix in suffixes
    ]
    assert lcp_array.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "é书\n", "a  b\t"]), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_texts_in_same_chunk_are_measured_independently(texts):
    for text, metrics in zip(
        texts, measure_texts(pa.array(texts), RepetitionRules()).to_pylist()
    ):
        words = split_words(text)
        repeated_positions = find_repeated_positions(words, 4)
        assert tuple(metrics.values())[:6] == reference_base_metrics(0, text)[1:]
        assert [
            i for span in metrics["repeat_spans"] for i in range(*span.values())
        ] == sorted(repeated_positions)
        assert metrics["covered_fraction"] == sum(
            len(words[i]) for i in repeated_positions
        ) / max(metrics["word_chars"], 1)
        assert metrics["longest_repeat"] == sum(
            bool(find_repeated_positions(words, n)) for n in range(1, len(words))
        )


def test_repetition_thresholds_reject_texts_that_pass_base_rules():
    repeated_phrase = " ".join(
        f"click here right now {generate_text(seed, 5)}" for seed in range(20)
    )
    long_repeat = (
        f"{generate_text(0, 140)} {generate_text(1, 720)} {generate_text(0, 140)}"
    )
    short_repeat = (
        f"{generate_text(0, 60)} {generate_text(1, 880)} {generate_text(0, 60)}"
    )
    metrics = measure_texts(
        pa.array([repeated_phrase, long_repeat, short_repeat, generate_text(2, 20)]),
        RepetitionRules(),
    )
    assert not any(metrics.field("base_failed").to_pylist())
    assert metrics.field("kept").to_pylist() == [False, False, True, True]


def test_sample_metrics_match_reference(spark, sample_dir, sample_docs):
    actual = queries.repetition_verdicts(spark, sample_dir).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [reference_base_metrics(doc["doc_id"], doc["text"]) for doc in sample_docs],
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual)


def test_edge_case_rows_are_measured_and_retained_rows_are_unchanged(odd_docs, no_docs):
    expected = [
        reference_base_metrics(doc_id, text)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(
        [row[:7] for row in measure_repetition(odd_docs).collect()], expected
    )
    assert_same_rows(
        drop_repetitive(odd_docs),
        [row for row in odd_docs.collect() if not reference_base_metrics(*row[:2])[-1]],
    )
    assert (
        measure_repetition(no_docs).collect()
        == drop_repetitive(no_docs).collect()
        == []
    )

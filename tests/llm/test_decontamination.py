"""Test benchmark leak detection against a brute-force reference and synthetic paraphrases."""

import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import decontamination, queries
from shelfrank.llm.decontamination import (
    weighted_lcs,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from shelfrank.llm.hashing import WordHasher, bucket_index
from shelfrank.llm.latent_space import LatentSpace, LatentSpaceParams
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings

ITEM_SCHEMA = "item_id bigint, text string"
MANY_BLOCKS_CONF = {**LARGE_DATA_CONF, decontamination.QUERY_BLOCK_ROWS.setting: 4}


def test_weighted_lcs_matches_recursive_reference():
    rng = np.random.default_rng(0)
    patterns = rng.integers(5, size=(60, 7))
    texts = rng.integers(5, size=(60, 11))
    weights = rng.random((60, 7))

    @cache
    def reference_lcs(row, i, j):
        if i < 0 or j < 0:
            return 0
        match_score = reference_lcs(row, i - 1, j - 1) + weights[row, i] * (
            patterns[row, i] == texts[row, j]
        )
        return max(
            match_score, reference_lcs(row, i - 1, j), reference_lcs(row, i, j - 1)
        )

    assert weighted_lcs(patterns, weights, texts) == pytest.approx(
        [reference_lcs(row, 6, 10) for row in range(60)]
    )


def test_randomized_svd_finds_leading_singular_vectors(spark):
    rng = random.Random(0)
    texts = [
        " ".join(
            f"topic{i % 4}word{w}" for w in rng.sample(range(15 + 3 * (i % 4)), 12)
        )
        for i in range(400)
    ]
    space = LatentSpace.fit(
        create_documents_df(spark, texts), LatentSpaceParams(rank=4, power_iterations=2)
    )

    terms = bucket_index(WordHasher()(pa.array(texts)).hashes, 20).reshape(400, 12)
    doc_freqs = np.bincount(terms.ravel())[terms]
    assert np.abs(space.idf[terms]) == pytest.approx(np.log(402 / (doc_freqs + 1)))
    matrix = np.zeros((400, 2048))
    weights = space.idf[terms]
    np.add.at(
        matrix,
        (np.arange(400)[:, None], terms % 2048),
        weights / np.linalg.norm(weights, axis=1, keepdims=True),
    )
    _, values, vectors = np.linalg.svd(matrix, full_matrices=False)
    assert space.singular_values == pytest.approx(values[:4], rel=1e-3)
    assert np.linalg.norm(vectors[:4] @ space.basis, axis=0) == pytest.approx(
        np.ones(4), abs=1e-3
    )


def test_sample_leaks_match_brute_force_8gram_overlap(spark, sample_dir, sample_docs):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 8]) for i in range(len(words) - 7)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in queries.read_table(spark, sample_dir, "benchmark").collect()
        )
    )
    expected = [
        (doc["doc_id"], bool(extract_ngrams(doc["text"]) & benchmark_ngrams))
        for doc in sample_docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_finds_quotes_and_paraphrases_in_corpus_skewed_to_one_item(spark):
    rng = random.Random(2)
    items = [generate_text(1000 + i, 16 + i) for i in range(60)]

    def pad_with_random_text(passage):
        prefix, suffix = (
            generate_text(rng.randrange(10**9), rng.randrange(120)) for _ in range(2)
        )
        return f"{prefix} {passage} {suffix}"

    def paraphrase(item):
        edits = [lambda word: "", lambda word: "other", lambda word: f"{word} added"]
        return " ".join(
            rng.choice(edits)(word) if i % 5 == 2 else word
            for i, word in enumerate(item.split())
        )

    quotes = [pad_with_random_text(item.upper().replace(" ", ",\n")) for item in items]
    texts = [
        *quotes,
        *(pad_with_random_text(paraphrase(item)) for item in items),
        *(pad_with_random_text(items[9]) for _ in range(400)),
    ]
    docs_df = create_documents_df(
        spark, [*texts, *(pad_with_random_text("") for _ in range(700))]
    )
    leak_pairs = {
        row[:2]
        for row in find_leaks(
            docs_df, spark.createDataFrame(enumerate(items), ITEM_SCHEMA)
        ).collect()
    }

    verbatim_pairs = {(i, i) for i in range(60)} | {(i, 9) for i in range(120, 520)}
    paraphrase_pairs = {(60 + i, i) for i in range(60)}
    assert verbatim_pairs <= leak_pairs <= verbatim_pairs | paraphrase_pairs
    assert len(leak_pairs & paraphrase_pairs) >= 0.9 * len(paraphrase_pairs)


def test_flags_excerpt_of_long_item_but_not_short_phrase(spark):
    item_words = [f"q{i}" for i in range(80)]
    docs_df = create_documents_df(
        spark,
        [
            " ".join(item_words[20:34]),
            " ".join(item_words[20:27]),
            *(generate_text(i, 500) for i in range(200)),
        ],
    )
    assert find_leaks(
        docs_df, spark.createDataFrame([(7, " ".join(item_words))], ITEM_SCHEMA)
    ).select("doc_id").collect() == [(0,)]


def test_flags_partial_question_only_when_answer_is_present(spark):
    question_words = [f"q{i}" for i in range(24)]
    partial_question = " ".join(
        word if i % 2 else "other" for i, word in enumerate(question_words)
    )
    docs_df = create_documents_df(
        spark,
        [
            f"{partial_question} so forty two",
            f"{partial_question} so forty one",
            *(generate_text(i, 500) for i in range(200)),
        ],
    )
    benchmark_df = spark.createDataFrame(
        [(7, " ".join(question_words), "Forty-two")], f"{ITEM_SCHEMA}, answer string"
    )
    assert find_leaks(docs_df, benchmark_df).select(
        "doc_id", "item_id", "answer_found"
    ).collect() == [(0, 7, True)]


@pytest.mark.parametrize("plans", [{}, MANY_BLOCKS_CONF], ids=["one", "many"])
def test_handles_edge_case_documents_and_items_for_any_block_count(
    spark, odd_docs, plans
):
    end_of_long_text = " ".join(generate_text(1, 60_000).split()[-20:])
    rows = [
        (1, None),
        (2, " ?"),
        (3, end_of_long_text),
        (None, generate_text(33, 50)),
        (5, "two words"),
        (6, "same line"),
    ]
    benchmark_df = spark.createDataFrame(
        [
            *rows,
            (8, generate_text(30, 50)),
            (7, generate_text(30, 50)),
            (9, generate_text(31, 50)),
        ]
        * 2,
        ITEM_SCHEMA,
    )
    benchmark_df = with_conflicting_columns(
        benchmark_df.withColumnRenamed("item_id", "number")
    ).drop("item_id")
    benchmark_df = benchmark_df.withColumnRenamed("number", "item_id")
    with settings(spark, plans):
        report = build_contamination_report(odd_docs, benchmark_df).collect()
        clean_df = drop_contaminated(odd_docs, benchmark_df)
        dropped_rows = odd_docs.exceptAll(clean_df).select("doc_id").collect()

    assert (
        len(report) == len(make_edge_case_rows())
        and clean_df.columns == odd_docs.columns
    )
    contaminated_rows = [
        (row["doc_id"], row["n_items"], row["item_id"])
        for row in report
        if row["contaminated"]
    ]
    assert_same_rows(
        contaminated_rows,
        [(21, 1, 3), (None, 1, None), (3, 1, 5), (500, 2, 7), (500, 2, 7), (501, 1, 9)],
    )
    assert Counter(doc_id for (doc_id,) in dropped_rows) == Counter(
        doc_id for doc_id, *_ in contaminated_rows
    )


def test_empty_inputs_produce_no_leaks(spark, odd_docs, no_docs):
    benchmark_df = spark.createDataFrame([(1, generate_text(30, 50))], ITEM_SCHEMA)
    assert build_contamination_report(no_docs, benchmark_df).count() == 0
    assert drop_contaminated(odd_docs, benchmark_df.limit(0)).count() == len(
        make_edge_case_rows()
    )

"""Test language identification: held-out accuracy and language proportions in synthetic multilingual texts."""

import zlib

import numpy as np
import pytest

from shelfrank.llm import queries
from shelfrank.llm.language_id import (
    LanguageModel,
    estimate_proportions,
    identify_languages,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

ALPHABETS = {"aa": "abcdefghij", "bb": "jihgfklmno", "cc": "абвгдежзик"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 2000, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(10)
    ]
    invalid_rows = [("123", "dd"), (None, "ee"), ("text", None)]
    return LanguageModel.fit(
        spark.createDataFrame([*rows, *invalid_rows], "text string, lang string")
    )


def test_classifies_held_out_sample_documents_accurately(
    spark, sample_dir, sample_docs
):
    predictions = sorted(queries.language_predictions(spark, sample_dir).collect())
    assert [row[:2] for row in predictions] == [
        (d["doc_id"], zlib.crc32(b"%d" % d["doc_id"]) % 4 == 2) for d in sample_docs
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == doc["lang"]
                for row, doc in zip(predictions, sample_docs)
                if row["held_out"]
            ]
        )
        > 0.97
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_expectation_maximization_recovers_mixture_proportions():
    likelihoods = np.random.default_rng(0).dirichlet(np.full(200, 0.1), size=3)
    proportions, _ = estimate_proportions(
        likelihoods, 1000 * np.array([0.6, 0.4, 0]) @ likelihoods
    )
    assert proportions == pytest.approx([0.6, 0.4, 0], abs=0.01)


def test_reports_additional_language_only_if_gain_exceeds_penalty(spark, model):
    mixtures = [
        {"aa": 300},
        {"aa": 300, "cc": 1},
        {"bb": 210, "aa": 90},
        {"cc": 150, "aa": 100, "bb": 50},
    ]
    texts = [
        " ".join(
            generate_text(99, n_words, ALPHABETS[lang])
            for lang, n_words in mixture.items()
        )
        for mixture in mixtures
    ]
    predictions = sorted(
        identify_languages(create_documents_df(spark, texts), model).collect()
    )

    assert model.languages == list(ALPHABETS)
    for row, expected in zip(predictions, [mixtures[0], mixtures[0], *mixtures[2:]]):
        assert row["lang_pred"] == next(iter(expected))
        assert dict(row["languages"]) == pytest.approx(
            {lang: n / 300 for lang, n in expected.items()}, abs=0.04
        )
        assert row["score"] == pytest.approx(row["languages"][0]["share"], abs=0.02)


def test_only_texts_without_letters_are_undetermined(spark, odd_docs, model):
    predictions_df = identify_languages(odd_docs, LanguageModel.fit(odd_docs)).select(
        "doc_id", "lang_pred"
    )
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(
        predictions_df,
        [
            (doc_id, "aa" if has_letter else "und")
            for doc_id, has_letter in letter_flags
        ],
    )
    assert identify_languages(
        create_documents_df(spark, ["12 ½ _ 😀 \u0301"]), model
    ).collect() == [(0, "und", 0.0, [])]


def test_fewer_hash_bits_allow_more_languages(spark):
    rows = [(seed, generate_text(seed, 200), f"l{seed}") for seed in range(300)]
    training_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    with pytest.raises(ValueError, match="more than 256 languages"):
        LanguageModel.fit(training_df)
    predictions_df = identify_languages(
        training_df.filter("doc_id IN (0, 299)"),
        LanguageModel.fit(training_df, bits=12),
    )
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred"), [(0, "l0"), (299, "l299")]
    )


def test_handles_empty_inputs(odd_docs, no_docs, model):
    assert identify_languages(no_docs, model).collect() == []
    assert {
        row["lang_pred"]
        for row in identify_languages(odd_docs, LanguageModel.fit(no_docs)).collect()
    } == {"und"}

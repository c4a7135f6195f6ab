"""Test that token files round-trip the tokenizer's output and that Elias-Fano offsets are lossless and compact."""

import os
import zlib
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shelfrank.llm import queries, tokenizing
from shelfrank.llm.elias_fano import EliasFano
from shelfrank.llm.token_files import read_token_files, write_token_files
from shelfrank.llm.tokenizing import Encoder, Vocabulary
from tests import support
from tests.llm.corpus import make_edge_case_rows, generate_text

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
MANY_SHARDS_CONF = {
    "spark.sql.shuffle.partitions": 5,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def words():
    return queries.load_word_vocabulary()


def make_reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


def make_word_encoder(vocabulary):
    encoder = Encoder(Path(vocabulary.path).read_text(encoding="utf-8"), vocabulary)
    return lambda texts: [
        np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder(pa.array(texts))
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.one_of(st.integers(0, 3), st.integers(0, 2**50)), min_size=1, max_size=300
    )
)
def test_select_returns_every_encoded_value(gaps):
    values = np.cumsum(gaps)
    encoded = EliasFano.encode(values)
    assert [encoded.select(i) for i in range(len(values))] == values.tolist()
    with pytest.raises(IndexError):
        encoded.select(len(values))


def test_bits_per_offset_are_close_to_log2_of_mean_length():
    values = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 5000))
    encoded = EliasFano.encode(values)
    assert (
        8 * len(encoded.low + encoded.high + encoded.samples) / len(values)
        < np.log2(1000) + 2.6
    )
    assert [encoded.select(i) for i in range(len(values))] == values.tolist()


def test_per_word_encoding_matches_full_text_encoding(words):
    reference_encoder = make_reference_encoder(words)
    word_encoder = make_word_encoder(words)
    separators = [
        " ",
        " ",
        "\n",
        ".",
        "!?",
        "'s",
        "'",
        "\u0301",
        "\u030c",
        "\x7f",
        "\x85",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fragments = st.sampled_from([*separators, "Σ", "J", "İ", "É", "Ab", "7"])
    latin_texts = [
        " ".join(
            f"{chr(code)} A{chr(code)}, {chr(code)}b{chr(code)}"
            for code in range(0x250)
        )
    ]
    assert word_encoder(latin_texts) == [reference_encoder(*latin_texts)]

    @HYPOTHESIS_SETTINGS
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=3), max_size=12).map("".join),
            min_size=1,
            max_size=3,
        )
    )
    def assert_encodings_match(texts):
        assert word_encoder(texts) == [reference_encoder(text) for text in texts]

    assert_encodings_match()


def test_word_cache_eviction_does_not_change_token_ids(words, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    reference_encoder = make_reference_encoder(words)
    word_encoder = make_word_encoder(words)
    assert all(
        word_encoder([generate_text(seed % 3, 300)])
        == [reference_encoder(generate_text(seed % 3, 300))]
        for seed in range(9)
    )


def test_special_tokens_can_be_encoded_as_plain_text(words):
    assert make_word_encoder(words)(["<|endoftext|>"]) == [[49407, 2]]
    assert (
        49407
        not in make_word_encoder(replace(words, specials_as_text=True))(
            ["<|endoftext|>"]
        )[0]
    )


def test_sample_round_trips_with_expected_offsets_and_checksums(
    spark, sample_dir, sample_docs, words
):
    encode = make_reference_encoder(words)
    expected = []
    offset = 0
    for doc in sample_docs:
        ids = np.array(encode(doc["text"]), "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    support.assert_same_rows(queries.token_offsets(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "wide", [False, True], ids=["words in 16 bits", "bytes in 32 bits"]
)
def test_edge_case_tokens_are_contiguous_across_shards_and_blocks(
    spark, odd_docs, tmp_path, words, wide
):
    vocabulary = (
        Vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 70_000
        )
        if wide
        else words
    )
    with support.settings(spark, MANY_SHARDS_CONF):
        write_token_files(odd_docs, str(tmp_path), vocabulary, block_tokens=300)
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    encode = make_reference_encoder(vocabulary)

    non_null_ids = sorted(
        doc_id for doc_id, *_ in make_edge_case_rows() if doc_id is not None
    )
    assert [row["doc_id"] for row in actual] == [*non_null_ids, None, None, None]
    assert [row["start"] for row in actual] == np.cumsum(
        [0, *(len(row["ids"]) for row in actual[:-1])]
    ).tolist()
    expected = [(doc_id, encode(text)) for doc_id, text, *_ in make_edge_case_rows()]
    support.assert_same_rows([(row["doc_id"], row["ids"]) for row in actual], expected)

    filtered_df = read_token_files(spark, str(tmp_path), doc_ids=[501, 30, 12345])
    support.assert_same_rows(
        filtered_df, [row for row in actual if row["doc_id"] in (501, 30)]
    )


def test_empty_input_round_trips_and_existing_files_are_not_overwritten(
    spark, no_docs, tmp_path, words
):
    assert queries.round_trip_token_files(no_docs, words, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(no_docs, str(tmp_path), words)

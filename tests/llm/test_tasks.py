"""Test text chunking, word hashing and array aggregation across tasks."""

import re

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import tasks
from shelfrank.llm.hashing import WordHasher


def test_chunking_preserves_texts_and_order():
    texts = [None, "a" * 5000, "", *["bb"] * 100, "c" * 900]
    chunks = [
        chunk.to_pylist()
        for chunk in tasks.iter_text_chunks(pa.array(texts), size=1000)
    ]
    assert sum(chunks, []) == [text or "" for text in texts]
    assert all(0 < len(chunk) <= 16 for chunk in chunks)


def test_word_hashes_match_only_for_equal_normalized_words():
    texts = [
        "Ab ba, AB-ab3 ab",
        "",
        "...",
        "ba 书本ab é É",
        "x" * 3000 + "y " + "x" * 3001,
    ]
    expected = [re.findall(r"[书本]|[a-z0-9é]+", text.lower()) for text in texts]
    hashed = WordHasher()(pa.array(texts))
    all_words = sum(expected, [])
    assert hashed.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_words, hashed.hashes)))
        == len(set(all_words))
        == len(set(hashed.hashes))
    )


@pytest.mark.parametrize("tasks_per_lane", [1024, 2], ids=["one step", "two steps"])
def test_aggregate_to_array_sums_across_tasks(spark, monkeypatch, tasks_per_lane):
    def update_counts(counts, batch):
        np.add.at(counts, np.divmod(batch["id"].to_numpy() % 9000, 5000), 1)

    monkeypatch.setattr(tasks, "_TASKS_PER_LANE", tasks_per_lane)
    counts = tasks.aggregate_to_array(
        spark.range(27_000, numPartitions=5), update_counts, (3, 5000)
    )
    assert counts.ravel().tolist() == [3] * 9000 + [0] * 6000

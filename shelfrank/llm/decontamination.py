"""Benchmark decontamination: detect documents that quote or paraphrase benchmark items.

The corpus and the benchmark are embedded in the same latent semantic space. Documents are split into passages with
50% overlap, and passages with high cosine similarity to a benchmark passage become candidates. Candidates are verified
by word-level longest common subsequence (LCS), which tolerates substitutions, insertions and deletions. A lower
overlap threshold applies if the item's answer follows or the LCS is long. Matching ignores case and punctuation.

The benchmark is the query set. It is broadcast in blocks of bounded size, so the corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_union,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfrank.llm.hashing import WordHasher, HashedWords
from shelfrank.llm.identity import row_key_column, exclude_by_row_key
from shelfrank.llm.latent_space import (
    Embedder,
    LatentSpace,
    LatentSpaceParams,
    to_padded_rows,
    normalize_rows,
)
from shelfrank.llm.tasks import coalesce_small_splits, make_text_udf, iter_text_chunks
from shelfrank.operators.arrays import to_list_array, to_matrix
from shelfrank.plans.limits import ConfigLimit
from shelfrank.plans.workspace import materialize_with_metrics

# Benchmark passages per broadcast block. The default takes 40 MB, including the embeddings.
QUERY_BLOCK_ROWS = ConfigLimit("spark.shelfrank.benchmarkBlockRows", 50_000)

_COSINE_BATCH_SIZE = 1 << 20
_CANDIDATE_BATCH_SIZE = 1024
_MATCH_SCHEMA = "item_id bigint, cosine double, overlap double, answer_found boolean"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds that determine whether a document leaks a benchmark item."""

    space: LatentSpaceParams = LatentSpaceParams()
    # Minimum cosine similarity of a candidate. For short items it is scaled down by the square root of their length.
    min_cosine: float = 0.36
    # Minimum IDF-weighted fraction of a benchmark passage that the LCS must cover.
    min_overlap: float = 0.55
    # Lower threshold that applies if the answer follows, or if the LCS has at least quote_words words (a partial quote).
    min_partial_overlap: float = 0.33
    quote_words: int = 13
    # A shorter LCS is treated as coincidental, unless it covers both the entire item and the entire document.
    min_words: int = 8
    # An item without an answer is treated as a completion task, with this many trailing words as its answer.
    closing_words: int = 4
    # Maximum distance, in words, from the matching passage to the start of the answer.
    answer_reach: int = 128


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and leaked item: ``doc_id``, ``item_id``, ``cosine``, ``overlap``, ``answer_found``.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. A long item
    is leaked if any of its passages is. Null texts, texts without words and empty inputs produce no matches, on either
    side. Rows with the same id and text are deduplicated, and a null id is treated like any other id.
    """
    return _find_leaks_by_row_key(docs, benchmark, rules).select(
        "identity.doc_id", "item_id", "cosine", "overlap", "answer_found"
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` (leaked item count) and the best match for each row of ``docs``.

    The best match is the ``item_id``, ``overlap`` and ``answer_found`` of the leak with the highest overlap, with ties
    broken by lowest item id. These columns are null for uncontaminated documents.
    """
    best_match = F.min(
        struct(-col("overlap"), "item_id", "overlap", "answer_found")
    ).alias("closest")
    leaks = (
        _find_leaks_by_row_key(docs, benchmark, rules)
        .groupBy("identity")
        .agg(count("*").alias("n_items"), best_match)
    )
    report = (
        docs.select(row_key_column())
        .join(leaks, "identity", "left")
        .fillna({"n_items": 0})
    )
    detail_cols = [
        "n_items",
        "closest.item_id",
        "closest.overlap",
        "closest.answer_found",
    ]
    return report.select(
        "identity.doc_id", (col("n_items") > 0).alias("contaminated"), *detail_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all columns."""
    leak_keys, metrics = materialize_with_metrics(
        _find_leaks_by_row_key(docs, benchmark, rules).select("identity")
    )
    return exclude_by_row_key(docs, leak_keys, metrics["rows"])


def weighted_lcs(
    patterns: np.ndarray, weights: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return the maximum total weight of a common subsequence for each pair of pattern and text rows."""
    # Use one column per pair to vectorize each dynamic programming step across all pairs.
    dp = np.zeros((patterns.shape[1] + 1, len(texts)), np.float32)
    patterns = np.ascontiguousarray(patterns.T)
    weights = np.ascontiguousarray(weights.T, np.float32)
    for word in np.ascontiguousarray(texts.T):
        matches = patterns == word
        pairs = np.flatnonzero(matches.any(axis=0))
        extended = np.maximum(
            dp[1:, pairs], dp[:-1, pairs] + matches[:, pairs] * weights[:, pairs]
        )
        dp[1:, pairs] = np.maximum.accumulate(extended, axis=0)
    return dp[-1]


class BenchmarkMatcher:
    """Matches texts against one block of benchmark passages."""

    def __init__(
        self, passages: pa.Table, embedder: Embedder, rules: LeakRules
    ) -> None:
        self._passages = passages
        self._embed = embedder
        self._rules = rules
        self._words = to_matrix(passages["words"]).view(np.uint64)
        self._half = rules.space.passage_words // 2
        half_vectors = embedder(self._words.reshape(-1, self._half))
        self._vectors = normalize_rows(half_vectors[0::2] + half_vectors[1::2])
        self._lengths = np.count_nonzero(self._words, axis=1)
        # At any alignment, some document passage contains at least three quarters of a fully quoted passage.
        length_ratio = np.minimum(self._lengths / (1.5 * self._half), 1)
        self._floors = (rules.min_cosine * np.sqrt(length_ratio)).astype(np.float32)
        idf = embedder.rarity(self._words)
        self._shares = idf / np.maximum(idf.sum(axis=1, keepdims=True), 1e-9)

    def __call__(
        self, words: HashedWords
    ) -> Iterator[tuple[int, int | None, float, float, bool]]:
        """Yield ``(text index, item id, cosine, overlap, answer found)`` for each verified candidate."""
        rules, (half_passages, first_rows) = self._rules, to_padded_rows(
            words, self._half, gap=2
        )
        for rows, queries, cosines in self._candidates(half_passages):
            # Extend the window by half a passage on each side to capture matches that cross the candidate's bounds.
            windows = half_passages[rows[:, None] + np.arange(-1, 3)].reshape(
                len(rows), -1
            )
            overlaps = weighted_lcs(
                self._words[queries], self._shares[queries], windows
            )
            shortlist = np.flatnonzero(
                overlaps >= min(rules.min_partial_overlap, rules.min_overlap)
            )
            patterns = self._words[queries[shortlist]]
            lcs_lens = weighted_lcs(patterns, patterns > 0, windows[shortlist])
            text_ids = np.searchsorted(first_rows, rows[shortlist], side="right") - 1
            min_lens = np.minimum(
                rules.min_words,
                np.maximum(self._lengths[queries[shortlist]], words.counts[text_ids]),
            )
            for i, text_id, lcs_len in compress(
                zip(shortlist, text_ids.tolist(), lcs_lens), lcs_lens >= min_lens
            ):
                passage_idx = int(queries[i])
                end = first_rows[text_id] * self._half + words.counts[text_id]
                answer_found = self._has_answer(
                    passage_idx, half_passages.ravel()[(rows[i] - 1) * self._half : end]
                )
                if (
                    answer_found
                    or overlaps[i] >= rules.min_overlap
                    or lcs_len >= rules.quote_words
                ):
                    item_id = self._passages["item_id"][passage_idx].as_py()
                    yield text_id, item_id, round(float(cosines[i]), 3), round(
                        float(overlaps[i]), 4
                    ), answer_found

    def _candidates(
        self, half_passages: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the candidates' start rows, benchmark passage indices and cosine similarities in bounded batches."""
        non_empty = half_passages[:, 0] > 0
        # A passage spans two consecutive rows of a text, or one row if the text has only one.
        start_rows = 1 + np.flatnonzero(
            non_empty[1:-1] & (non_empty[2:] | ~non_empty[:-2])
        )
        vectors = self._embed(half_passages)
        batch_size = max(_COSINE_BATCH_SIZE // len(self._vectors), 64)
        for batch_rows in np.split(
            start_rows, range(batch_size, len(start_rows), batch_size)
        ):
            cosines = (
                normalize_rows(vectors[batch_rows] + vectors[batch_rows + 1])
                @ self._vectors.T
            )
            candidates = np.flatnonzero(cosines >= self._floors)
            for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
                offsets, queries = np.divmod(
                    candidates[start : start + _CANDIDATE_BATCH_SIZE],
                    len(self._vectors),
                )
                yield batch_rows[offsets], queries, cosines[offsets, queries]

    def _has_answer(self, passage_idx: int, context: np.ndarray) -> bool:
        answer = self._passages["answer"][passage_idx].values.to_numpy().view(np.uint64)
        context = context[: 4 * self._half + self._rules.answer_reach + len(answer)]
        if not 0 < len(answer) <= len(context):
            return False
        return bool(
            (sliding_window_view(context, len(answer)) == answer).all(axis=1).any()
        )


def _find_leaks_by_row_key(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return the row key (``identity``) and match columns, with one row per document and leaked item."""
    if rules.space.passage_words % 2:
        raise ValueError("passages overlap by half, so their length must be even")
    spark = docs.sparkSession
    keyed_docs = docs.select(row_key_column(), "text")
    schema = f"identity {keyed_docs.schema['identity'].dataType.simpleString()}, {_MATCH_SCHEMA}"
    passages, metrics = materialize_with_metrics(
        _build_benchmark_passages(benchmark, rules)
    )
    if not metrics["rows"]:
        return spark.createDataFrame([], schema)

    space = LatentSpace.fit(
        coalesce_small_splits(docs).select("text").union(benchmark.select("text")),
        rules.space,
    )
    model = spark.sparkContext.broadcast((space.idf, space.basis))
    block_count = math.ceil(metrics["rows"] / QUERY_BLOCK_ROWS.of(spark))
    match_dfs = []
    for block_id in range(block_count):
        block = passages.filter(
            pmod(xxhash64("item_id", "words"), block_count) == block_id
        ).toArrow()
        if len(block):
            match_dfs.append(
                _search_block(
                    keyed_docs,
                    model,
                    spark.sparkContext.broadcast(block),
                    rules,
                    schema,
                )
            )
    max_aggs = [
        F.max(name).alias(name) for name in ("cosine", "overlap", "answer_found")
    ]
    return (
        reduce(DataFrame.union, match_dfs).groupBy("identity", "item_id").agg(*max_aggs)
    )


def _build_benchmark_passages(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Split items into passages with 50% overlap: ``item_id``, zero-padded ``words`` hashes and ``answer`` hashes."""
    hasher = WordHasher()
    width = rules.space.passage_words

    def hash_words(texts: pa.Array) -> pa.Array:
        words = hasher(texts)
        return to_list_array(words.hashes.view(np.int64), words.counts)

    hash_udf = make_text_udf(hash_words, "array<bigint>")
    raw_answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"),
        hash_udf("text"),
        hash_udf(raw_answer.cast("string")),
    )
    word_count = size("all")
    suffix = F.slice(
        "all",
        greatest(word_count - rules.closing_words, lit(0)) + 1,
        rules.closing_words,
    )
    answer = when(size("given") > 0, col("given")).otherwise(suffix)
    last_start = greatest(word_count - width, lit(0)) + 1
    starts = array_union(
        sequence(lit(1), last_start, lit(width // 2)), array(last_start)
    )
    padding = array_repeat(lit(0).cast("long"), width - word_count)
    words = explode(
        transform(starts, lambda start: concat(F.slice("all", start, width), padding))
    )
    passages = items.toDF("item_id", "all", "given").select(
        "item_id", words.alias("words"), answer.alias("answer")
    )
    return passages.filter(col("words")[0] != 0).distinct()


def _search_block(
    docs: DataFrame, model: Broadcast, block: Broadcast, rules: LeakRules, schema: str
) -> DataFrame:
    match_types = {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
    }

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        matcher = BenchmarkMatcher(block.value, Embedder(*model.value), rules)
        for batch in batches:
            row_keys = batch["identity"]
            for texts in iter_text_chunks(batch["text"]):
                if matches := list(matcher(hasher(texts))):
                    text_ids, *columns = zip(*matches)
                    match_arrays = map(pa.array, columns, match_types.values())
                    yield pa.record_batch(
                        [row_keys.take(list(text_ids)), *match_arrays],
                        ["identity", *match_types],
                    )
                row_keys = row_keys[len(texts) :]

    return docs.mapInArrow(search_partition, schema)

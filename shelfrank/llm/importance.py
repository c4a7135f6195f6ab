"""Importance resampling to select documents that resemble a target corpus.

Based on Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance Resampling" (2023). The target
and raw corpora each get a bag-of-n-grams model over hashed unigrams and bigrams. A document's importance weight is its
likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top k samples k documents
without replacement, in proportion to their weights.

With smoothing, a long, high-quality text can outweigh a few words that the target would never use, such as abusive
terms. A blocklist of these words is learned from examples of unwanted text. They are treated as having zero target
probability, so documents with more than the allowed number of them are never sampled.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, col, count_if, lit, log, shiftright

from shelfrank.llm.hashing import WordHasher, HashedWords, bucket_index, mix64
from shelfrank.llm.selection import POSITION_BITS, find_thresholds, random_position
from shelfrank.llm.tasks import (
    aggregate_to_array,
    coalesce_small_splits,
    make_text_udf,
    iter_text_chunks,
)
from shelfrank.plans.workspace import materialize, materialize_with_metrics

# Bound on the absolute value of asinh(key) for any sampling key, even for a 2 GB text.
_SAMPLING_KEY_RANGE = 32.0
# Use enough buckets that a blocked word rarely collides with a benign one.
_BLOCKLIST_HASH_BITS = 20


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw probability for each hash bucket."""

    log_ratios: np.ndarray  # one row for unigrams, one for bigrams
    bits: int
    barred_words: np.ndarray = field(
        default_factory=lambda: np.zeros(1 << _BLOCKLIST_HASH_BITS, bool)
    )

    @classmethod
    def fit(
        cls, target: DataFrame, raw: DataFrame, bits: int = 16, prior: float = 10.0
    ) -> "ImportanceModel":
        """Fit the model by counting the n-grams in both corpora's ``text`` into ``2**bits`` buckets per order.

        The target model is smoothed towards the raw one with ``prior`` pseudocounts per bucket, so that buckets with
        little evidence have a log ratio near 0. If the target corpus is empty, all weights are 1.
        """
        target_counts, raw_counts = (
            _count_ngrams(corpus, bits) for corpus in (target, raw)
        )
        scale = target_counts.sum(axis=1, keepdims=True) / np.maximum(
            raw_counts.sum(axis=1, keepdims=True), 1
        )
        return cls(np.log((target_counts + prior) / (raw_counts * scale + prior)), bits)

    def barring(
        self,
        unwanted: DataFrame,
        benign: DataFrame,
        min_ratio: float = 200.0,
        min_llr: float = 12.0,
    ) -> "ImportanceModel":
        """Return a copy with a blocklist of the words that distinguish the ``text`` of ``unwanted`` from ``benign``.

        A word counts once per text. It is blocked if it is over ``min_ratio`` times as frequent in unwanted text and
        the log-likelihood ratio against equal frequencies exceeds ``min_llr``. If either corpus is empty, no words
        are blocked.
        """
        unwanted_counts, benign_counts = (
            _count_document_frequencies(corpus) for corpus in (unwanted, benign)
        )
        blocklist = np.zeros(len(unwanted_counts), bool)
        if unwanted_counts.any() and benign_counts.any():
            p_unwanted = unwanted_counts.sum() / (
                unwanted_counts.sum() + benign_counts.sum()
            )
            candidates = np.flatnonzero(
                unwanted_counts * (1 - p_unwanted)
                > min_ratio * benign_counts * p_unwanted
            )
            observed = np.stack(
                [unwanted_counts[candidates], benign_counts[candidates]]
            )
            expected = np.outer([p_unwanted, 1 - p_unwanted], observed.sum(axis=0))
            blocklist[candidates] = (
                observed * np.log(np.maximum(observed, 1) / expected)
            ).sum(axis=0) > min_llr
        return replace(self, barred_words=blocklist)

    def weigh(self, text: Column | str) -> Column:
        """Return a struct of ``log_weight`` and ``n_barred`` (distinct blocked words), both 0 for null or blank text."""
        hasher = WordHasher(keep_symbols=True)

        def score_texts(texts: pa.Array) -> pa.Array:
            words = hasher(texts)
            log_weights = np.zeros(len(texts))
            for log_ratios, (text_ids, buckets) in zip(
                self.log_ratios, _hash_ngrams(words, self.bits)
            ):
                log_weights += np.bincount(text_ids, log_ratios[buckets], len(texts))
            blocked_counts = np.bincount(
                _distinct_word_buckets(words, self.barred_words)[0],
                minlength=len(texts),
            )
            return pa.StructArray.from_arrays(
                [log_weights, blocked_counts], ["log_weight", "n_barred"]
            )

        return make_text_udf(score_texts, "log_weight double, n_barred bigint")(text)

    def log_weight(self, text: Column | str) -> Column:
        """Return the log importance weight of the full text under the smoothed models, or 0 if it is null or blank."""
        return self.weigh(text)["log_weight"]


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    fraction: float,
    seed: int = 0,
    max_blocked: int = 1,
) -> DataFrame:
    """Sample ``fraction`` of the eligible documents (``doc_id``, ``text``), rounded to an integer count k.

    A document is eligible with up to ``max_blocked`` distinct blocked words, to allow for quotes and hash collisions.
    Returns, for every row, ``doc_id``, ``log_weight``, ``key`` (log weight plus Gumbel noise), ``kept`` (whether it
    was sampled) and ``n_barred``. The noise is a hash of seed, id and text, so reruns are deterministic. Rows with the
    same id and text tie and are kept or dropped together, whichever is closer to k. Null text is scored as empty.
    """
    # A 52-bit integer plus 0.5 is exact as a double, which keeps the uniform value strictly between 0 and 1.
    uniform = (
        shiftright(random_position(seed, "doc_id", "text"), POSITION_BITS - 52) + 0.5
    ) / 2.0**52
    scored = docs.select(
        "doc_id", model.weigh("text").alias("found"), uniform.alias("uniform")
    )
    key = col("found.log_weight") - log(-log("uniform"))
    is_eligible = col("n_barred") <= max_blocked
    # Materialize the constant group column on both sides, or Catalyst would constant-fold it and drop the join key.
    keyed = scored.select("doc_id", "found.*", key.alias("key"), lit(0).alias("group"))
    keyed, metrics = materialize_with_metrics(keyed, eligible=count_if(is_eligible))

    # Find the k-th highest key using histograms over a position that decreases as the key increases.
    position = (
        (_SAMPLING_KEY_RANGE - asinh("key"))
        * (2.0**POSITION_BITS / (2 * _SAMPLING_KEY_RANGE))
    ).cast("long")
    candidates = keyed.filter(is_eligible).select(
        "group", position.alias("position"), lit(1).alias("weight")
    )
    sample_size = round(fraction * metrics["eligible"])
    budget = docs.sparkSession.sql(
        "SELECT 0 AS group, 0 AS tier, :k AS budget", {"k": sample_size}
    )
    threshold = find_thresholds(candidates, materialize(budget)).first()["threshold"]
    return keyed.select(
        "doc_id",
        "log_weight",
        "key",
        (is_eligible & (position < threshold)).alias("kept"),
        "n_barred",
    )


def _hash_ngrams(words: HashedWords, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(text indices, buckets)`` for the unigrams and for the bigrams."""
    text_ids = words.text_index
    same_text = text_ids[1:] == text_ids[:-1]
    bigrams = mix64(3 * words.hashes[:-1] + words.hashes[1:])[same_text]
    return [
        (text_ids, bucket_index(words.hashes, bits)),
        (text_ids[1:][same_text], bucket_index(bigrams, bits)),
    ]


def _count_ngrams(corpus: DataFrame, bits: int) -> np.ndarray:
    hasher = WordHasher(keep_symbols=True)

    def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for texts in iter_text_chunks(batch["text"]):
            for order_counts, (_, buckets) in zip(
                counts, _hash_ngrams(hasher(texts), bits)
            ):
                order_counts += np.bincount(buckets, minlength=len(order_counts))

    return aggregate_to_array(
        coalesce_small_splits(corpus).select("text"), accumulate, (2, 1 << bits)
    )


def _distinct_word_buckets(
    words: HashedWords, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, blocklist bucket) pairs as two arrays, optionally filtered by ``bucket_mask``."""
    buckets = bucket_index(words.hashes, _BLOCKLIST_HASH_BITS)
    packed_keys = words.text_index << _BLOCKLIST_HASH_BITS | buckets
    packed_keys = np.sort(
        packed_keys if bucket_mask is None else packed_keys[bucket_mask[buckets]]
    )
    return np.divmod(
        packed_keys[np.diff(packed_keys, prepend=-1) > 0], 1 << _BLOCKLIST_HASH_BITS
    )


def _count_document_frequencies(corpus: DataFrame) -> np.ndarray:
    hasher = WordHasher(keep_symbols=True)

    def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for texts in iter_text_chunks(batch["text"]):
            np.add.at(counts, _distinct_word_buckets(hasher(texts))[1], 1)

    return aggregate_to_array(
        coalesce_small_splits(corpus).select("text"),
        accumulate,
        (1 << _BLOCKLIST_HASH_BITS,),
    )

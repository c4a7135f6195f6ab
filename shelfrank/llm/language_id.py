"""Language identification that models a document as a mixture of languages.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014). Each
language is a distribution over hashed character n-grams. Expectation-maximization estimates a document's mixture
proportions, and a language is selected only if it improves the log-likelihood by more than a penalty.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.llm.hashing import IDEOGRAPH, LETTER, character_classes, to_code_points
from shelfrank.llm.tasks import aggregate_to_array, coalesce_small_splits, make_text_udf

UNDETERMINED = "und"

# The model is broadcast to every executor, so cap its size at 64 MB.
_MAX_PROBABILITIES = 1 << 24
# Fraction of each language's probability mass that is spread uniformly over all buckets to cover unseen n-grams.
_SMOOTHING = 0.01
_MAX_STEPS = 100
_TOLERANCE = 1e-3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang:string,share:double>>"
)


class CharNgramHasher:
    """Hashes the character n-grams of lowercased text, collapsing each run of non-letters into one separator."""

    def __init__(self, orders: Sequence[int], bits: int) -> None:
        self.orders = orders
        self.bits = bits
        self._letters = None

    def __call__(self, text: str) -> np.ndarray:
        """Return the bucket index of each n-gram, or an empty array if the text has no letters."""
        if self._letters is None:
            is_letter = np.isin(character_classes(), (LETTER, IDEOGRAPH))
            self._letters = np.arange(len(is_letter), dtype=np.uint32) * is_letter
        code_points = self._letters.take(to_code_points(f"a {text.lower()} "))
        code_points = code_points[1:][(code_points[1:] | code_points[:-1]) > 0]
        if len(code_points) == 1:
            return code_points[:0]
        hashes = np.ones(len(code_points) + 1, np.uint32)
        buckets = []
        for order in range(1, max(self.orders) + 1):
            hashes = (hashes[:-1] ^ code_points[order - 1 :]) * _HASH_MULTIPLIER
            if order in self.orders:
                buckets.append(hashes >> (32 - self.bits))
        return np.concatenate(buckets)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language probability distributions over n-gram buckets."""

    languages: list[str]
    probabilities: np.ndarray  # one row per bucket, one column per language
    grams: CharNgramHasher

    @classmethod
    def fit(
        cls, examples: DataFrame, orders: Sequence[int] = (2, 3, 4), bits: int = 16
    ) -> "LanguageModel":
        """Fit the model to ``examples`` (``text``, ``lang``), ignoring rows with no language or no letters.

        Model size is capped: the default ``bits`` allows 256 languages, and each bit removed doubles that limit.
        """
        examples = coalesce_small_splits(examples).filter(
            col("lang").isNotNull() & col("text").isNotNull()
        )
        max_languages = _MAX_PROBABILITIES >> bits
        languages = sorted(
            row["lang"]
            for row in examples.select("lang").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"the examples name more than {max_languages} languages, which takes fewer than {bits} bits"
            )
        lang_index = {lang: i for i, lang in enumerate(languages)}
        hasher = CharNgramHasher(orders, bits)

        def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                np.add.at(counts[lang_index[lang]], hasher(text.as_py()), 1)

        counts = aggregate_to_array(
            examples.select("lang", "text"), accumulate, (len(languages), 1 << bits)
        )
        non_empty = np.flatnonzero(counts.any(axis=1))
        frequencies = counts[non_empty].T / counts[non_empty].sum(axis=1)
        probabilities = (1 - _SMOOTHING) * frequencies + _SMOOTHING / (1 << bits)
        return cls(
            [languages[i] for i in non_empty],
            np.ascontiguousarray(probabilities, np.float32),
            hasher,
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Predict the languages of each row of ``docs`` (``doc_id``, ``text``) independently, using its full text.

    ``languages`` lists the selected languages by descending ``share``, and ``lang_pred`` is the first. ``score`` is
    that language's proportion in the mixture of all languages. Each additional language must improve the log-likelihood
    of n n-grams by more than ``penalty * log(n)``. Ties are broken by language name.

    Null texts and texts without letters get ``und``, a score of 0 and an empty language list, as do all texts if the
    model has no languages. Duplicate rows are preserved.
    """
    probabilities = docs.sparkSession.sparkContext.broadcast(model.probabilities)
    languages, hasher = model.languages, model.grams
    languages_type = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
    result_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "languages": languages_type}
    )

    def predict(text: str) -> tuple:
        buckets, counts = np.unique(hasher(text), return_counts=True)
        if not languages or not len(buckets):
            return UNDETERMINED, 0.0, []
        likelihoods = probabilities.value.take(buckets, axis=0).T.astype(
            np.float64, order="C"
        )
        selected, shares, proportions = select_languages(
            likelihoods, counts.astype(np.float64), penalty
        )
        detected = [
            (languages[lang_idx], float(share))
            for lang_idx, share in zip(selected, shares)
        ]
        return (
            languages[selected[0]],
            min(float(proportions[selected[0]]), 1.0),
            detected,
        )

    predict_udf = make_text_udf(
        lambda texts: pa.array(map(predict, texts.to_pylist()), result_type),
        _PREDICTION_SCHEMA,
    )
    return docs.select("doc_id", predict_udf("text").alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def estimate_proportions(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate the mixture proportions by expectation-maximization and return them with their log-likelihood.

    ``likelihoods`` has one row per language and one column per distinct n-gram. ``counts`` holds the n-gram counts.
    """
    frequencies = counts / counts.sum()
    shares = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(_MAX_STEPS):
        prev_shares = shares
        shares = shares * (likelihoods @ (frequencies / (shares @ likelihoods)))
        if np.abs(shares - prev_shares).max() < _TOLERANCE:
            break
    return shares, counts @ np.log(shares @ likelihoods)


def select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return greedily selected language indices and their shares, largest first, plus the full mixture proportions."""
    proportions, max_loglik = estimate_proportions(likelihoods, counts)
    top_lang, *candidates = np.argsort(-proportions, kind="stable")
    selected = [top_lang]
    shares = np.ones(1)
    loglik = counts @ np.log(likelihoods[top_lang])
    min_gain = penalty * np.log(counts.sum())
    for candidate in candidates:
        # The full mixture is an upper bound on the log-likelihood of any subset of languages.
        if max_loglik - loglik <= min_gain:
            break
        new_shares, new_loglik = estimate_proportions(
            likelihoods[[*selected, candidate]], counts
        )
        if new_loglik - loglik > min_gain:
            selected = [*selected, candidate]
            shares = new_shares
            loglik = new_loglik
    order = np.argsort(-shares, kind="stable")
    return np.array(selected)[order], shares[order], proportions

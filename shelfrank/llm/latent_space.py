"""Latent semantic analysis of passages: hashed TF-IDF vectors and a distributed randomized SVD.

The SVD follows Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011). For the passage-term matrix A
and a random matrix W, the range of AW approximates the span of the leading left singular vectors. Only A'AW is needed,
which is a sum over passages whose size is independent of the corpus, so A is never materialized or shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.hashing import WordHasher, HashedWords, bucket_index
from shelfrank.llm.tasks import aggregate_to_array, iter_text_chunks

# Words are hashed to 2^20 terms, each with its own IDF. Term 0 is reserved for padding.
_TERM_BITS = 20
_OVERSAMPLING = 8
# Number of word vectors gathered per batch, small enough to fit in the CPU cache.
_WORD_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LatentSpaceParams:
    """Parameters of the decomposition. Signed feature hashing maps terms to ``2**column_bits`` columns."""

    passage_words: int = 32
    rank: int = 128
    column_bits: int = 11
    power_iterations: int = (
        0  # each refines the singular vectors at the cost of one more pass over the texts
    )
    seed: int = 0


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: the signed IDF of each term, the leading right singular vectors and their singular values."""

    idf: np.ndarray
    basis: np.ndarray  # one row per column of the passage-term matrix
    singular_values: np.ndarray

    @classmethod
    def fit(
        cls, texts: DataFrame, params: LatentSpaceParams = LatentSpaceParams()
    ) -> "LatentSpace":
        """Fit the model to all passages in the ``text`` column, with one pass for the IDF and one for the SVD."""
        idf = _compute_signed_idf(texts, params.passage_words)
        shape = (1 << params.column_bits, params.rank + _OVERSAMPLING)
        sketch = np.random.default_rng(params.seed).standard_normal(shape)
        for _ in range(params.power_iterations + 1):
            projection = np.linalg.qr(sketch).Q.astype(np.float32)
            sketch = _gram_product(texts, idf, projection, params.passage_words)

        # With (AW)'(AW) = E L E', the columns of Q = AW E L^-1/2 are orthonormal, and A'Q follows from the sketch.
        eigvals, eigvecs = np.linalg.eigh(projection.T @ sketch)
        nonzero = eigvals > 1e-6 * max(eigvals[-1], 1e-6)
        basis, singular_values, _ = np.linalg.svd(
            sketch @ eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero]), False
        )
        return cls(
            idf,
            basis[:, : params.rank].astype(np.float32),
            singular_values[: params.rank],
        )


class Embedder:
    """Embeds rows of word hashes in a latent space.

    Each hashed column's vector is L2-normalized, so a word's weight depends only on its IDF, even if frequent
    boilerplate dominates the leading singular vectors.
    """

    def __init__(self, idf: np.ndarray, basis: np.ndarray) -> None:
        self._idf = idf
        self._vectors = normalize_rows(basis)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Return one embedding per row. The map is linear, so adjacent rows can be summed to embed a longer passage."""
        return _sparse_matmul(
            *_tf_idf(rows, self._idf, len(self._vectors)), self._vectors
        )

    def rarity(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the IDF of each word hash, or 0 for padding."""
        return np.abs(self._idf[bucket_index(word_hashes, _TERM_BITS)])


def to_padded_rows(
    words: HashedWords, width: int, gap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes as zero-padded rows of length ``width``, and the index of each text's first row.

    Every text starts a new row and has ``gap`` blank rows before and after it.
    """
    row_counts = -(-words.counts // width) + gap
    first_rows = gap + np.cumsum(row_counts) - row_counts
    offsets = first_rows * width - (np.cumsum(words.counts) - words.counts)
    padded = np.zeros((gap + row_counts.sum()) * width, np.uint64)
    padded[np.repeat(offsets, words.counts) + np.arange(len(words.hashes))] = (
        words.hashes
    )
    return padded.reshape(-1, width), first_rows


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.maximum(norms, np.float32(1e-6))[:, None]


def _distinct_terms(rows: np.ndarray) -> np.ndarray:
    """Return each row's distinct terms, replacing duplicates with padding."""
    terms = np.sort(bucket_index(rows, _TERM_BITS).astype(np.int32), axis=1)
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    return terms


def _tf_idf(
    rows: np.ndarray, idf: np.ndarray, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse TF-IDF matrix as ``(column indices, weights)``, using binary term frequency."""
    terms = _distinct_terms(rows)
    return terms & (num_columns - 1), idf.take(terms)


def _sparse_matmul(
    columns: np.ndarray, weights: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply the sparse matrix ``(columns, weights)`` by ``dense``."""
    product = np.empty((len(columns), 1, dense.shape[1]), np.float32)
    batch_size = max(_WORD_BATCH_SIZE // columns.shape[1], 1)
    for start in range(0, len(columns), batch_size):
        batch = slice(start, start + batch_size)
        np.matmul(
            weights[batch, None], dense.take(columns[batch], axis=0), out=product[batch]
        )
    return product[:, 0]


def _add_transposed_matmul(
    total: np.ndarray, columns: np.ndarray, weights: np.ndarray, dense: np.ndarray
) -> None:
    """Multiply the transpose of the sparse matrix by ``dense`` and add the result to ``total`` in place."""
    entries = np.flatnonzero(weights)
    keys = columns.ravel()[entries].astype(np.min_scalar_type(len(total) - 1))
    entries = entries[np.argsort(keys, kind="stable")]
    rows = entries // columns.shape[1]
    values = weights.ravel()[entries]
    product = np.empty(total.shape, np.float32)
    for column, (start, end) in enumerate(
        pairwise([0, *np.bincount(keys, minlength=len(total)).cumsum().tolist()])
    ):
        product[column] = values[start:end].dot(dense.take(rows[start:end], axis=0))
    total += product


def _passages(
    batch: pa.RecordBatch, hasher: WordHasher, width: int
) -> Iterator[np.ndarray]:
    return (
        to_padded_rows(hasher(texts), width)[0]
        for texts in iter_text_chunks(batch["text"])
    )


def _compute_signed_idf(texts: DataFrame, width: int) -> np.ndarray:
    hasher = WordHasher()

    def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for passages in _passages(batch, hasher, width):
            np.add.at(counts, _distinct_terms(passages).ravel(), 1)
            counts[-1] += len(passages)

    counts = aggregate_to_array(texts, accumulate, ((1 << _TERM_BITS) + 1,))
    idf = np.log((counts[-1] + 2) / (counts[:-1] + 1)).astype(np.float32)
    # A term's low bits determine its column, so the top bit provides an independent sign.
    idf[len(idf) // 2 :] *= -1
    idf[0] = 0
    return idf


def _gram_product(
    texts: DataFrame, idf: np.ndarray, projection: np.ndarray, width: int
) -> np.ndarray:
    """Compute A'AW, where W is ``projection`` and each row of A is a passage's L2-normalized TF-IDF vector."""
    hasher = WordHasher()
    broadcast_arrays = texts.sparkSession.sparkContext.broadcast((idf, projection))

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        term_idf, dense = broadcast_arrays.value
        for passages in _passages(batch, hasher, width):
            columns, weights = _tf_idf(passages, term_idf, len(dense))
            weights = normalize_rows(weights)
            _add_transposed_matmul(
                total, columns, weights, _sparse_matmul(columns, weights, dense)
            )

    return aggregate_to_array(texts, accumulate, projection.shape, np.float64)

"""Conversions between Arrow list columns and numpy, for the linear algebra that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The rows in batches of at most ``size``, none of them empty."""
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list."""
    values = pc.list_flatten(column).to_numpy()
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_padded_transpose(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors in double precision with one row per dimension, and an all-zero vector after the last."""
    numbers = np.zeros((len(column[0]) if len(column) else 0, len(column) + 1))
    start = 0
    for chunk in filter(len, column.chunks):
        numbers[:, start : start + len(chunk)] = to_matrix(chunk).T
        start += len(chunk)
    return numbers


def lookup_indices(held: pa.ChunkedArray, wanted: pa.ChunkedArray) -> np.ndarray:
    """Where each wanted id stands among the held ones. One that is missing gets the place after the last."""
    return (
        pc.index_in(wanted, held, skip_nulls=True)
        .fill_null(len(held))
        .to_numpy()
        .astype(np.intp)
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Cut consecutive values into lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a list column."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths of the rows, summed from left to right so that every task gets the same bits."""
    return np.sqrt(
        sum((numbers * numbers for numbers in vectors.T), np.zeros(len(vectors)))
    )


def to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1. An all-zero row gets the direction of the first axis."""
    lengths = row_norms(vectors)[:, None]
    first_axis = np.repeat(np.eye(1, vectors.shape[1]), len(vectors), axis=0)
    return np.divide(vectors, lengths, out=first_axis, where=lengths > 0)

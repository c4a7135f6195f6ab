"""Executor-side scoring of a batch of queries against one bounded, in-memory block of targets."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.numbers import RANKING_SCALE
from shelfrank.operators.arrays import (
    row_norms,
    split_batches,
    to_list_array,
    to_matrix,
)
from shelfrank.operators.search.frame import Frame

MATCHES_SCHEMA = "id bigint, matches array<struct<id: bigint, score: double>>"

_SCORE_BATCH_SIZE = 1 << 19
_MIN_QUERY_BATCH_SIZE = 16
_STRIPES_PER_MATCH = 16
# Number of largest-norm targets scanned first to derive the minimum whitened norm a query's matches must have.
_INITIAL_SCAN_SIZE = 1024
# Screening in float32 is three times as fast, but too imprecise once the largest norm is this many times the median.
_SINGLE_PRECISION_SPAN = 100


@dataclass(frozen=True)
class MatchRule:
    """Match criteria: a query matches the top ``limit`` targets that score above ``floor``.

    With a limit, matches are sorted by descending score, with ties broken by ascending id. Without one, they are sorted
    by id. With ``cosine``, self-matches are excluded and scores are rounded to nine decimals for ranking. Dot product
    search requires a limit. An unlimited search with ``one_way`` returns only targets with a greater id than the query.
    """

    cosine: bool
    floor: float
    limit: int | None
    one_way: bool = False

    def __post_init__(self) -> None:
        if not self.floor >= 0 or not (
            self.cosine if self.limit is None else self.limit > 0
        ):
            raise ValueError(
                f"the floor must not be negative and the limit must be positive: {self}"
            )


class TargetBlock:
    """A non-empty block of targets held in memory.

    Candidate pairs are screened with a matrix product, using scores scaled to at most 1 and a margin for rounding
    error. The few that pass are rescored term by term in double precision, and only that score determines the result.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rule: MatchRule) -> None:
        norms = row_norms(vectors)
        self._rule = rule
        self._longest = norms.max()
        self._frame = Frame.of(vectors)
        whitened_norms = (
            np.ones(len(ids))
            if rule.cosine
            else row_norms(self._frame.targets(vectors))
        )
        order = np.lexsort((ids, -whitened_norms))
        self._ids = ids[order]
        self._lengths = norms[order]
        self._reach = whitened_norms[order]
        self._by_id = np.argsort(self._ids)
        self._copy_numbers = _copy_numbers(ids, vectors)[order]
        self._columns = np.ascontiguousarray(vectors[order].T)

        use_float32 = rule.cosine or self._longest < _SINGLE_PRECISION_SPAN * np.median(
            norms
        )
        scaled = self._columns / (self._lengths if rule.cosine else self._longest)
        self._screen_columns = scaled.astype(np.float32 if use_float32 else np.float64)
        error_bound = (
            2
            * (len(self._columns) + 2)
            * float(np.finfo(self._screen_columns.dtype).eps)
        )
        self._margin = (
            max(error_bound, 2 / RANKING_SCALE) if rule.cosine else error_bound
        )

    def match(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the match lists of the queries that have at least one match.

        Targets scoring below a query's threshold (the ``bar`` column) may be pruned. The optional ``excluded`` column
        lists target ids to skip.
        """
        scan_sizes = self._widths(queries)
        pending = np.argsort(-scan_sizes)[: np.count_nonzero(scan_sizes)]
        while len(pending):
            scan_size = scan_sizes[pending[0]]
            chunk, pending = np.split(
                pending, [max(_MIN_QUERY_BATCH_SIZE, _SCORE_BATCH_SIZE // scan_size)]
            )
            yield self._match_within(queries.take(chunk), scan_size)

    def _widths(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return the number of targets each query must scan, in descending order of whitened target norm."""
        if (
            self._rule.cosine
            or len(self._ids) <= _INITIAL_SCAN_SIZE
            or not len(queries)
        ):
            return np.full(len(queries), len(self._ids))
        thresholds = [
            self._screen(chunk, _INITIAL_SCAN_SIZE)[1]
            for chunk in split_batches(
                [queries], _SCORE_BATCH_SIZE // _INITIAL_SCAN_SIZE
            )
        ]
        vectors = to_matrix(queries["features"])
        min_norms = self._frame.needed_reach(
            vectors, np.concatenate(thresholds) * row_norms(vectors) * self._longest
        )
        return np.searchsorted(-self._reach, -min_norms, side="right")

    def _match_within(self, queries: pa.RecordBatch, scan_size: int) -> pa.RecordBatch:
        approx_scores, thresholds = self._screen(queries, scan_size)
        is_candidate = approx_scores >= thresholds.astype(approx_scores.dtype)[:, None]
        if self._rule.one_way:
            is_candidate &= queries["id"].to_numpy()[:, None] < self._ids[:scan_size]
        rows, columns = np.divmod(np.flatnonzero(is_candidate), scan_size)
        vectors = to_matrix(queries["features"])
        scores = sum(
            query_dim.take(rows) * target_dim.take(columns)
            for query_dim, target_dim in zip(vectors.T, self._columns)
        )
        if self._rule.cosine:
            scores = scores / (row_norms(vectors)[rows] * self._lengths[columns])
        return self._lists(queries["id"].to_numpy(), rows, self._ids[columns], scores)

    def _screen(
        self, queries: pa.RecordBatch, scan_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate scores for the first ``scan_size`` targets and a per-query lower bound on match scores."""
        limit = self._rule.limit
        vectors = to_matrix(queries["features"])
        norms = row_norms(vectors)
        approx_scores = (vectors / norms[:, None]).astype(
            self._screen_columns.dtype
        ) @ self._screen_columns[:, :scan_size]
        excluded_rows, excluded_columns = self._barred(queries, scan_size)
        approx_scores[excluded_rows, excluded_columns] = -np.inf

        thresholds = queries["bar"].to_numpy() / (
            1 if self._rule.cosine else norms * self._longest
        )
        if limit and scan_size > limit:
            # Among targets with identical vectors, only those with the lowest ids can be in the top k.
            approx_scores[
                :,
                self._copy_numbers[:scan_size]
                >= limit + np.bincount(excluded_rows, minlength=1).max(),
            ] = -np.inf
            # The k-th largest stripe maximum is a lower bound on the k-th largest score overall.
            num_stripes = min(scan_size, _STRIPES_PER_MATCH * limit)
            stripe_maxima = (
                approx_scores[:, : scan_size - scan_size % num_stripes]
                .reshape(len(vectors), -1, num_stripes)
                .max(axis=1)
            )
            thresholds = np.maximum(
                thresholds, np.partition(stripe_maxima, -limit, axis=1)[:, -limit]
            )
        return approx_scores, thresholds - self._margin

    def _barred(
        self, queries: pa.RecordBatch, scan_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the excluded pairs in the score matrix."""
        rows = target_ids = np.empty(0, dtype=np.int64)
        if self._rule.cosine:
            rows = np.arange(len(queries))
            target_ids = queries["id"].to_numpy()
        if "excluded" in queries.schema.names:
            sizes = pc.list_value_length(queries["excluded"]).fill_null(0).to_numpy()
            rows = np.concatenate([rows, np.repeat(np.arange(len(queries)), sizes)])
            target_ids = np.concatenate(
                [target_ids, queries["excluded"].flatten().to_numpy()]
            )
        columns = self._by_id.take(
            np.searchsorted(self._ids, target_ids, sorter=self._by_id), mode="clip"
        )
        is_scanned = (self._ids[columns] == target_ids) & (columns < scan_size)
        return rows[is_scanned], columns[is_scanned]

    def _lists(
        self,
        ids: np.ndarray,
        rows: np.ndarray,
        target_ids: np.ndarray,
        scores: np.ndarray,
    ) -> pa.RecordBatch:
        selected = np.flatnonzero(scores > self._rule.floor)
        if self._rule.limit:
            sort_scores = (
                np.rint(scores * RANKING_SCALE) if self._rule.cosine else scores
            )
            selected = selected[
                np.lexsort(
                    (target_ids[selected], -sort_scores[selected], rows[selected])
                )
            ]
            ranks = np.arange(len(selected)) - np.searchsorted(
                rows[selected], rows[selected]
            )
            selected = selected[ranks < self._rule.limit]
        sizes = np.bincount(rows[selected], minlength=len(ids))
        matches = pa.StructArray.from_arrays(
            [pa.array(target_ids[selected]), pa.array(scores[selected])],
            ["id", "score"],
        )
        return pa.record_batch(
            {"id": ids[sizes > 0], "matches": to_list_array(matches, sizes[sizes > 0])}
        )


def _copy_numbers(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return, for each target, a lower bound on the number of targets with an identical vector and a lower id."""
    order = np.lexsort((ids, vectors[:, 0], row_norms(vectors)))
    sorted_vectors = vectors[order]
    positions = np.arange(len(ids))
    is_run_start = np.concatenate(
        [[True], (sorted_vectors[1:] != sorted_vectors[:-1]).any(axis=1)]
    )
    duplicate_ranks = np.empty(len(ids), dtype=int)
    duplicate_ranks[order] = positions - np.maximum.accumulate(
        np.where(is_run_start, positions, 0)
    )
    return duplicate_ranks

"""An index that partitions targets into cells of similar norm and direction, so that queries can prune most of them.

The norm bands follow Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product" (2015). The bounds on directions are those of the Voronoi partitioning in Lu et al., "Efficient Processing
of k Nearest Neighbor Joins using MapReduce" (2012), adapted to the unit sphere.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from shelfrank.operators.arrays import (
    to_unit_vectors,
    row_norms,
    split_batches,
    to_matrix,
)
from shelfrank.operators.search.frame import Frame
from shelfrank.plans.workspace import materialize

# These cap the number of cells, and therefore the size of all cell data that is collected or broadcast.
_MAX_BANDS = 12
_MAX_DIRECTIONS = 4096
_SAMPLE_PER_CELL = 32

BATCH_ROWS = 256
_MIN_SAMPLE_SIZE = 1024
_KMEANS_ITERATIONS = 5
_BOUND_MARGIN = 1e-6


@dataclass(frozen=True)
class NormBand:
    """The cells for one range of target norms. Every array has one entry per cell."""

    numbers: np.ndarray
    centers: (
        np.ndarray
    )  # each target is assigned to the cell whose centroid is nearest to its direction
    radius: np.ndarray  # maximum angle between a member and the centroid
    longest: np.ndarray

    def best_cosine(self, directions: np.ndarray) -> np.ndarray:
        """Return an upper bound on the cosine similarity between each query and any member of each cell."""
        cosines = (directions @ self.centers.T).clip(-1, 1)
        radius_bound = np.cos(np.maximum(np.arccos(cosines) - self.radius, 0))
        # Members lie on the far side of the hyperplane bisecting their centroid and the query's nearest centroid.
        nearest_centroids = self.centers[cosines.argmax(axis=1)]
        centroid_distance = np.sqrt(
            np.maximum(2 - 2 * nearest_centroids @ self.centers.T, _BOUND_MARGIN)
        )
        plane_distance = (
            cosines.max(axis=1, keepdims=True) - cosines
        ) / centroid_distance
        plane_bound = np.sqrt(np.maximum(1 - plane_distance**2, 0))
        return np.minimum(radius_bound, plane_bound) + _BOUND_MARGIN


@dataclass(frozen=True)
class CellIndex:
    """Targets with their assigned ``cell`` (``members``) and cell metadata in descending norm order (``bands``)."""

    members: DataFrame
    bands: list[NormBand]
    frame: (
        Frame | None
    )  # whitening transform the cells are defined in; only set for dot product search
    sample: np.ndarray  # unit vectors of a random sample of targets, sorted by id

    @classmethod
    def of(
        cls, targets: DataFrame, count: int, rows_per_cell: int, by_length: bool
    ) -> "CellIndex":
        """Cluster ``count`` targets (at least one) into cells of about ``rows_per_cell`` rows.

        ``by_length`` also splits the targets into norm bands. Cosine search needs only one band.
        """
        num_cells = math.ceil(count / rows_per_cell)
        sampled_targets = targets.filter(
            is_sampled(
                max(
                    _SAMPLE_PER_CELL * min(num_cells, _MAX_DIRECTIONS), _MIN_SAMPLE_SIZE
                )
                / count
            )
        )
        sample, frame, edges = (
            to_matrix(sampled_targets.toArrow().sort_by("id")["features"]),
            None,
            np.empty(0),
        )
        if by_length:
            frame = Frame.of(sample)
            sample, edges = frame.targets(sample), _band_edges(
                targets, frame, rows_per_cell
            )
        sample, cumulative_cells = to_unit_vectors(sample), [
            0,
            *(2**band for band in range(len(edges))),
            num_cells,
        ]
        centroids = [
            _fit_centroids(sample, num_centroids)
            for num_centroids in np.diff(cumulative_cells).clip(1, _MAX_DIRECTIONS)
        ]

        members = materialize(_assign_cells(targets, frame, edges, centroids))
        cell_stats = (
            members.groupBy("cell")
            .agg(F.min("affinity"), F.max("length"))
            .toArrow()
            .sort_by("cell")
        )
        cell_ids, min_cosines, max_norms = (column.to_numpy() for column in cell_stats)
        (band_idx, centroid_idx), radius = np.divmod(
            cell_ids, _MAX_DIRECTIONS
        ), np.arccos(min_cosines.clip(-1, 1))
        band_masks = {i: band_idx == i for i in np.unique(band_idx)}
        bands = [
            NormBand(
                cell_ids[mask],
                centroids[i][centroid_idx[mask]],
                radius[mask],
                max_norms[mask],
            )
            for i, mask in band_masks.items()
        ]
        return cls(members.select("cell", "id", "features"), bands, frame, sample)


def split_by_norm(
    targets: DataFrame, count: int, max_rows: int
) -> tuple[DataFrame, DataFrame, Frame, float]:
    """Split ``count`` targets by whitened norm.

    Returns up to ``max_rows`` targets with the largest norms, the remaining targets, the whitening transform, and an
    upper bound on the whitened norms of the remaining targets.
    """
    frame = Frame.of(
        to_matrix(
            targets.orderBy(xxhash64("id"), "id")
            .limit(_MIN_SAMPLE_SIZE)
            .toArrow()["features"]
        )
    )

    def add_norms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "length",
                pa.array(row_norms(frame.targets(to_matrix(batch["features"])))),
            )

    schema = "id bigint, features array<double>, length double"
    with_norms = materialize(
        targets.select("id", "features").mapInArrow(add_norms, schema)
    )
    fraction = max_rows / count
    (norm_cutoff,) = with_norms.approxQuantile(
        "length", [1 - 0.9 * fraction], 0.05 * fraction
    )
    is_high_norm = col("length") > norm_cutoff
    return (
        with_norms.filter(is_high_norm).drop("length"),
        with_norms.filter(~is_high_norm).drop("length"),
        frame,
        norm_cutoff,
    )


def is_sampled(fraction: float) -> Column:
    """Return a predicate that selects a deterministic, hash-based ``fraction`` of the ids."""
    return pmod(xxhash64("id", lit("draw")), 1 << 40) < fraction * (1 << 40)


def _band_edges(targets: DataFrame, frame: Frame, rows_per_cell: int) -> np.ndarray:
    """Return descending norm boundaries, exceeded by about 1, 2, 4, ... times ``rows_per_cell`` targets."""

    def compute_norms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"length": row_norms(frame.targets(to_matrix(batch["features"])))}
            )

    sampled_norms = targets.filter(
        is_sampled(_SAMPLE_PER_CELL / rows_per_cell)
    ).mapInArrow(compute_norms, "length double")
    edge_ranks = min(_SAMPLE_PER_CELL, rows_per_cell) * 2 ** np.arange(_MAX_BANDS - 1)
    top_norms = (
        sampled_norms.orderBy(desc("length"))
        .limit(int(edge_ranks[-1]) + 1)
        .toArrow()["length"]
        .to_numpy()
    )
    return top_norms[edge_ranks[edge_ranks < len(top_norms)]]


def _fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit up to ``count`` unit centroids with spherical k-means. Poor centroids affect speed, not correctness."""
    centroids = np.random.default_rng(0).permutation(np.unique(sample, axis=0))[:count]
    chunks = np.array_split(sample, math.ceil(len(sample) / BATCH_ROWS))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        sums = (
            _BOUND_MARGIN * centroids
        )  # keeps a centroid unchanged if its members sum to zero
        np.add.at(sums, assignments, sample)
        centroids = to_unit_vectors(sums)
    return centroids


def _assign_cells(
    targets: DataFrame,
    frame: Frame | None,
    edges: np.ndarray,
    centroids: list[np.ndarray],
) -> DataFrame:
    def to_index_space(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["features"])
        return frame.targets(vectors) if frame else vectors

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = np.searchsorted(-edges, -row_norms(to_index_space(batch)))
            for band in np.unique(bands):
                for chunk in split_batches([batch.filter(bands == band)], BATCH_ROWS):
                    vectors = to_index_space(chunk)
                    cosines = to_unit_vectors(vectors) @ centroids[band].T
                    cell_ids = (band * _MAX_DIRECTIONS + cosines.argmax(axis=1)).astype(
                        np.int32
                    )
                    cell_columns = {
                        "cell": cell_ids,
                        "affinity": cosines.max(axis=1),
                        "length": row_norms(vectors),
                    }
                    yield pa.record_batch(
                        {
                            "id": chunk["id"],
                            "features": chunk["features"],
                            **cell_columns,
                        }
                    )

    return targets.mapInArrow(
        assign,
        "id bigint, features array<double>, cell int, affinity double, length double",
    )

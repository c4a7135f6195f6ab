"""A whitening transform under which a target's norm gives a useful upper bound on its dot products.

Model vectors have a large common mean and uneven variance, so their raw norms prune almost nothing. After centering
and whitening, most targets have too small a norm to reach any query's top k (Li et al., "FEXIPRO", 2017). The
transform is used only for pruning, never to compute scores.
"""

from dataclasses import dataclass

import numpy as np

from shelfrank.operators.arrays import row_norms

_MIN_VARIANCE = 1e-8
_MARGIN = 1e-6


@dataclass(frozen=True)
class Frame:
    """A whitening transform such that ``query @ target == query @ mean + queries(query) @ targets(target)``."""

    mean: np.ndarray
    axes: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(cls, targets: np.ndarray) -> "Frame":
        """Fit the transform that gives ``targets`` zero mean and equal variance in all directions."""
        mean = targets.mean(axis=0)
        variances, axes = np.linalg.eigh(
            (targets - mean).T @ (targets - mean) / len(targets)
        )
        return cls(
            mean,
            axes,
            np.sqrt(np.maximum(variances, _MIN_VARIANCE * np.mean(targets**2))),
        )

    def targets(self, vectors: np.ndarray) -> np.ndarray:
        """Center and whiten target vectors."""
        return (vectors - self.mean) @ self.axes / self.spreads

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        """Transform query vectors for comparison with whitened targets."""
        return vectors @ self.axes * self.spreads

    def needed_reach(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the minimum projection onto each transformed query that a whitened target needs to meet its threshold."""
        return (thresholds - queries @ self.mean) / row_norms(
            self.queries(queries)
        ) - _MARGIN

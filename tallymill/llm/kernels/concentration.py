"""Concentration steps (C-steps) for the minimum covariance determinant (MCD), using mergeable moments.

Each step keeps the fraction of points closest to the current estimate and uses their mean and
covariance as the next estimate. To do this in one pass over any number of blocks, moments are
aggregated into narrow distance bins. The outermost bin needed gets a fractional weight.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallymill.llm.kernels.lists import find_runs

# Bins (shells) per doubling of the squared distance, and the maximum absolute log2 of that distance.
_SHELLS_PER_DOUBLING = 8
_DOUBLINGS = 16


class Estimate(NamedTuple):
    """A centre and a whitening matrix that decorrelates deviations from it and scales them to unit variance."""

    center: np.ndarray
    whitening: np.ndarray
    log_determinant: float = math.inf


@dataclass(frozen=True)
class Concentration:
    """Fixed parameters of an MCD search."""

    # Fraction of the points used for each estimate.
    support: float
    # Per-dimension standard deviations whose squares are added to the covariance diagonal. This
    # regularisation keeps it invertible when most points have the same value in some dimension.
    least_spreads: np.ndarray
    # Consistency factor that corrects for the variance lost by trimming normally distributed data.
    inflation: float

    @classmethod
    def of(cls, support: float, min_stddevs) -> "Concentration":
        """Build the parameters from a support fraction and per-dimension minimum standard deviations."""
        num_dims = len(min_stddevs)
        consistency_factor = support / chi_squared_cdf(
            chi_squared_quantile(support, num_dims), num_dims + 2
        )
        return cls(support, np.array(min_stddevs, float), consistency_factor)

    def starts(self, medians: np.ndarray) -> list[Estimate]:
        """Return two initial estimates at the medians: one with all points equidistant, and one diagonal."""
        whitening = np.diag(1 / self.least_spreads)
        return [
            Estimate(medians, np.zeros_like(whitening)),
            Estimate(medians, whitening),
        ]

    def tally(
        self, points: np.ndarray, estimate: Estimate
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty distance bins in ascending order, with their counts, sums and cross-products."""
        squared_distances = (
            ((points - estimate.center) @ estimate.whitening.T) ** 2
        ).sum(axis=1)
        log_distances = np.log2(
            np.clip(squared_distances, 2.0**-_DOUBLINGS, 2.0**_DOUBLINGS)
        )
        bins = np.rint(log_distances * _SHELLS_PER_DOUBLING).astype(np.int32)
        order = np.argsort(bins)
        augmented = np.column_stack((np.ones(len(points)), points[order]))
        rows, columns = np.triu_indices(augmented.shape[1])
        bin_starts, _ = find_runs(bins[order])
        return bins[order][bin_starts], np.add.reduceat(
            augmented[:, rows] * augmented[:, columns], bin_starts
        )

    def step(self, moments: np.ndarray) -> Estimate:
        """Compute the next estimate from the moments of all distance bins."""
        counts = moments[:, 0]
        remaining = math.ceil(self.support * counts.sum()) - (counts.cumsum() - counts)
        sums = np.clip(remaining / counts, 0, 1) @ moments
        means = np.zeros((len(self.least_spreads) + 1,) * 2)
        rows, columns = np.triu_indices(len(means))
        means[rows, columns] = means[columns, rows] = sums / sums[0]
        center = means[0, 1:]
        covariance = self.inflation * (
            means[1:, 1:] - np.outer(center, center)
        ) + np.diag(self.least_spreads**2)
        cholesky_factor = np.linalg.cholesky(covariance)
        return Estimate(
            center,
            np.linalg.inv(cholesky_factor),
            2 * float(np.log(cholesky_factor.diagonal()).sum()),
        )


def chi_squared_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-squared cumulative distribution function with ``dof`` degrees of freedom."""
    half_x, shape = x / 2, dof / 2
    powers = (shape + k for k in range(int(2 * x) + 100))
    return sum(
        math.exp(power * math.log(half_x) - half_x - math.lgamma(power + 1))
        for power in powers
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high

"""Means and covariances used to fit linear models in closed form."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.functions.numeric import sum_columns


@dataclass(frozen=True)
class Moments:
    """Row count, means and sample covariance matrix for a set of columns."""

    columns: Sequence[str]
    rows: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        """Standard deviations, with 1 for constant columns to avoid division by zero."""
        stddevs = np.sqrt(self.covariance.diagonal())
        return np.where(stddevs > 0, stddevs, 1.0)

    @property
    def correlation(self) -> np.ndarray:
        """Correlation matrix, which is much better conditioned than the covariance. Undefined entries are zero."""
        with np.errstate(invalid="ignore"):
            return np.nan_to_num(
                self.covariance / np.outer(self.deviations, self.deviations),
                posinf=0,
                neginf=0,
            )

    def centred_sum(self, weights: Sequence[float]) -> Column:
        """Return the weighted sum of the first `len(weights)` columns after mean-centring them."""
        terms = zip(self.columns, self.means.tolist(), map(float, weights))
        return sum_columns(
            [
                F.lit(0.0),
                *[
                    (F.col(name) - mean) * weight
                    for name, mean, weight in terms
                    if weight
                ],
            ]
        )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of `columns` in a single pass. The columns must not contain nulls."""
    upper_indices = np.triu_indices(len(columns))
    summary = df.select(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(
            *[F.covar_samp(columns[i], columns[j]) for i, j in zip(*upper_indices)]
        ).alias("covariances"),
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = [
        value or 0.0 for value in summary["covariances"]
    ]
    return Moments(
        columns,
        summary["rows"],
        np.array([mean or 0.0 for mean in summary["means"]]),
        covariance,
    )

"""Per-second multivariate anomaly detection on the core signals."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions.numeric import sum_columns
from canlake.models.moments import compute_moments
from canlake.operators.points import second_levels
from canlake.workspace import checkpoint

CORE_SIGNALS = (
    "engine_speed",
    "engine_load",
    "fuel_rate",
    "ground_speed",
    "hydraulic_pressure",
)

# The 99.9% quantile of the chi-squared distribution with five degrees of freedom.
ANOMALY_THRESHOLD = 20.515

# Correlation matrix eigenvalues at or below this value are treated as rounding noise.
SINGULARITY_TOLERANCE = 1e-12


def detect_anomalies(
    samples: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each second that has all core signals by squared Mahalanobis distance, and flag scores above `threshold`.

    The score and flag are null for all rows if the covariance matrix is singular.
    """
    medians = checkpoint(second_levels(samples, CORE_SIGNALS).dropna())
    moments = compute_moments(medians, CORE_SIGNALS)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
    score = F.lit(None).cast("double")
    if moments.rows > len(CORE_SIGNALS) and eigenvalues.min() > SINGULARITY_TOLERANCE:
        whitening = (eigenvectors / np.sqrt(eigenvalues)).T / moments.deviations
        score = sum_columns(moments.centred_sum(weights) ** 2 for weights in whitening)
    scored = medians.select("file_name", "epoch_second", score.alias("anomaly_score"))
    return scored.withColumn("is_anomaly", F.col("anomaly_score") > threshold)

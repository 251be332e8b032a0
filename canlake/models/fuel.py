"""Estimate the fuel rate when the fuel signal is missing or faulty."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions.numeric import is_finite
from canlake.models.moments import compute_moments
from canlake.operators.points import second_levels
from canlake.workspace import checkpoint

# Speed times load is proportional to engine power, which drives fuel consumption.
FEATURES = ("engine_speed", "engine_load", "power")


def predict_fuel_rate(samples: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Fit a least-squares model and return `predicted_rate` for every second with engine speed and load.

    Every `hold_out_every`-th second is marked `held_out` and excluded from training so it can be used for evaluation.
    """
    per_second = checkpoint(
        second_levels(samples, ["engine_speed", "engine_load", "fuel_rate"]).dropna(
            subset=FEATURES[:2]
        )
    ).withColumns(
        {
            "power": F.col("engine_speed") * F.col("engine_load"),
            "held_out": F.col("epoch_second") % hold_out_every == 0,
        }
    )
    moments = compute_moments(
        per_second.filter("NOT held_out AND fuel_rate IS NOT NULL"),
        [*FEATURES, "fuel_rate"],
    )

    correlation = moments.correlation
    stddevs = moments.deviations
    coefficients = np.linalg.lstsq(
        correlation[:-1, :-1], correlation[:-1, -1], rcond=1e-12
    )[0]
    mean_rate = F.lit(float(moments.means[-1]) if moments.rows else None).cast("double")
    fitted = mean_rate + moments.centred_sum(coefficients * stddevs[-1] / stddevs[:-1])
    predicted = F.when(is_finite(fitted), fitted).otherwise(mean_rate)
    return per_second.select(
        "file_name",
        "epoch_second",
        "held_out",
        "fuel_rate",
        predicted.alias("predicted_rate"),
    )

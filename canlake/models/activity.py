"""Per-second machine activity classification, trained on operator-labelled intervals."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions.times import SECOND_US
from canlake.models.classify import classify
from canlake.operators.intervals import range_join
from canlake.operators.points import second_levels
from canlake.workspace import checkpoint

REQUIRED_SIGNALS = ("engine_speed", "ground_speed")
FEATURE_SIGNALS = (
    *REQUIRED_SIGNALS,
    "engine_load",
    "fuel_rate",
    "hydraulic_pressure",
    "pto_state",
    "gear",
)

# Feature signals are never negative, so the tree can separate this sentinel from real values.
MISSING_FEATURE_VALUE = -1.0

_SECOND_KEYS = ["file_name", "epoch_second"]


def predict_activities(
    samples: DataFrame, labels: DataFrame, hold_out_every: int = 5, max_depth: int = 5
) -> DataFrame:
    """Return the `predicted_activity` and operator label for every second that has engine and ground speed.

    Where labels overlap, the lowest `label_id` takes precedence. Every `hold_out_every`-th labelled interval is
    `held_out` in full to avoid leakage, since adjacent seconds are near-duplicates. The tree is kept shallow
    because the labels are noisy.
    """
    medians = checkpoint(
        second_levels(samples, FEATURE_SIGNALS)
        .dropna(subset=REQUIRED_SIGNALS)
        .fillna(MISSING_FEATURE_VALUE)
    )
    midpoint = F.try_add(
        F.try_multiply("epoch_second", F.lit(SECOND_US)), F.lit(SECOND_US // 2)
    )
    midpoints = medians.select(*_SECOND_KEYS, midpoint.alias("middle"))
    first_labels = (
        range_join(
            midpoints,
            labels.dropna(subset="activity"),
            ["file_name"],
            "middle",
            "start_ats",
            "end_ats",
        )
        .groupBy(_SECOND_KEYS)
        .agg(
            F.min_by("activity", "label_id").alias("marked_activity"),
            (F.min("label_id") % hold_out_every == 0).alias("held_out"),
        )
    )
    labelled = checkpoint(
        medians.join(first_labels, _SECOND_KEYS, "left").fillna(False)
    )
    features = VectorAssembler(
        inputCols=list(FEATURE_SIGNALS), outputCol="features"
    ).transform(labelled)
    tree = DecisionTreeClassifier(
        maxDepth=max_depth, minWeightFractionPerNode=0.02, seed=0
    )
    predictions = classify(features, tree, "marked_activity", "predicted_activity")
    return predictions.select(
        *_SECOND_KEYS, "marked_activity", "held_out", "predicted_activity"
    )

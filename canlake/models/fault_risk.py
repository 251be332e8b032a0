"""Predict the per-second risk that a trouble code is about to become active, using current and past signal values."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions.names import log_start_of
from canlake.functions.times import epoch_second
from canlake.operators.joins import join_lookup, filter_by_values
from canlake.operators.points import is_signal, filter_valid_samples
from canlake.operators.series import SeriesSpec
from canlake.workspace import checkpoint_and_aggregate

# Only seconds with a value for the first of these signals are scored.
FEATURE_SIGNALS = ("coolant_temp", "engine_load", "engine_speed", "oil_temp")
# Each signal's level is also compared with its trailing mean over these window lengths.
LOOKBACK_SECONDS = (2, 8)
BLOCK_SECONDS = 600

# Sentinel below any real level or delta, so a tree can split on missing values.
MISSING_FEATURE_VALUE = -1e9

_SECOND_KEYS = ["file_name", "epoch_second"]


def forecast_onsets(
    samples: DataFrame,
    episodes: DataFrame,
    monitored_files: DataFrame,
    horizon_seconds: int = 3,
    hold_out_every: int = 5,
    signals: tuple[str, ...] = FEATURE_SIGNALS,
) -> DataFrame:
    """Label each second of `monitored_files` by whether an episode starts within the horizon, and predict its `risk`.

    Entire files are `held_out`, based on their start time, because adjacent seconds are near-duplicates. The risk
    is the mean label in the leaves of a random forest, or null if there is no training data.
    """
    onset = epoch_second("active_ats")
    positive_seconds = episodes.select(
        "file_name",
        F.explode(F.sequence(onset - horizon_seconds, onset - 1)).alias("epoch_second"),
    )
    features = build_risk_features(
        filter_by_values(samples, monitored_files, "file_name"), signals
    )
    labelled = join_lookup(
        features,
        positive_seconds.distinct().withColumn("onset_follows", F.lit(True)),
        _SECOND_KEYS,
        "left",
    )
    labelled = labelled.fillna(False).withColumn(
        "held_out", log_start_of("file_name") % hold_out_every == 0
    )
    labelled, training_count = checkpoint_and_aggregate(
        labelled, F.count_if(~F.col("held_out"))
    )
    if training_count:
        assembled = VectorAssembler(
            inputCols=features.columns[len(_SECOND_KEYS) :], outputCol="features"
        ).transform(labelled)
        forest = RandomForestRegressor(
            predictionCol="risk",
            numTrees=24,
            maxDepth=7,
            maxBins=128,
            minInstancesPerNode=8,
            seed=0,
        ).setFeatureSubsetStrategy("0.5")
        training = assembled.filter(~F.col("held_out")).select(
            "features", F.col("onset_follows").cast("double").alias("label")
        )
        scored = forest.fit(training).transform(assembled)
    else:
        scored = labelled.withColumn("risk", F.lit(None).cast("double"))
    return scored.select(*_SECOND_KEYS, "onset_follows", "held_out", "risk")


def build_risk_features(
    samples: DataFrame, signals: tuple[str, ...] = FEATURE_SIGNALS
) -> DataFrame:
    """Compute each signal's max, deltas from trailing means and trailing max per file and second, without lookahead."""
    max_exprs = [
        F.max(F.when(is_signal(name), F.col("value"))).alias(f"level_{i}")
        for i, name in enumerate(signals)
    ]
    valid_samples = filter_valid_samples(
        samples.filter(is_signal(*signals))
    ).withColumn("epoch_second", epoch_second("ats"))
    per_second = valid_samples.groupBy(_SECOND_KEYS).agg(*max_exprs)
    series = SeriesSpec(["file_name"], "epoch_second", block_width=BLOCK_SECONDS)
    rolling_features = {}
    for level_col in per_second.columns[len(_SECOND_KEYS) :]:
        for lookback in LOOKBACK_SECONDS:
            trailing_window = series.within_block.rangeBetween(-lookback, -1)
            rolling_features[f"{level_col}_rise_{lookback}"] = F.col(level_col) - F.avg(
                level_col
            ).over(trailing_window)
        rolling_features[f"{level_col}_peak"] = F.max(level_col).over(trailing_window)
    features = series.apply_with_margin(
        per_second,
        lambda block: block.withColumns(rolling_features),
        max(LOOKBACK_SECONDS),
    )
    feature_names = [*per_second.columns[len(_SECOND_KEYS) :], *rolling_features]
    clipped = [
        F.least(
            F.greatest(name, F.lit(MISSING_FEATURE_VALUE)),
            F.lit(-MISSING_FEATURE_VALUE),
        ).alias(name)
        for name in feature_names
    ]
    return features.dropna(subset="level_0").select(*_SECOND_KEYS, *clipped)

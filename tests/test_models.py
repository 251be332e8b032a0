import math
import random

import numpy as np
import pytest

from canlake import schemas
from canlake.models.activity import predict_activities
from canlake.models.anomalies import CORE_SIGNALS, detect_anomalies
from canlake.models.discovery import discover_signals
from canlake.models.fuel import predict_fuel_rate
from canlake.models.regimes import SIGNALS, cluster_operating_regimes
from canlake.models.fault_risk import build_risk_features
from canlake.queries import models
from canlake.queries.definitions import load_sql
from canlake.sources.tables import read_table
from tests.support import (
    SECOND,
    assert_matches_sql,
    assert_same_rows,
    make_frame,
    collect_sorted_rows,
    run_sql,
    sample,
    table,
)


def read_pivoted_signals(data_dir, required, optional=()):
    long_pdf = run_sql(data_dir, load_sql("second_levels")).to_pandas()
    wide_pdf = long_pdf.pivot(
        index=["file_name", "epoch_second"],
        columns="common_signal_name",
        values="level",
    )
    return wide_pdf[[*required, *optional]].dropna(subset=list(required)).sort_index()


def to_pandas_by_second(df):
    return df.toPandas().set_index(["file_name", "epoch_second"]).sort_index()


def create_per_second_signals_df(spark, signals, rows):
    records = [
        sample(name, second * SECOND, float(v))
        for second, row in enumerate(rows)
        for name, v in zip(signals, row)
    ]
    return table(spark, schemas.SIGNALS, records)


def compute_holdout_accuracy(df, label_col, prediction_col):
    pairs = collect_sorted_rows(df.where("held_out"), label_col, prediction_col)
    assert len(pairs) >= 100
    return sum(label == prediction for label, prediction in pairs) / len(pairs)


def test_fuel_model_matches_least_squares_fit_on_training_set(spark, data_dir):
    medians = read_pivoted_signals(
        data_dir, ["engine_speed", "engine_load"], ["fuel_rate"]
    )
    speed, load, fuel = medians.to_numpy().T
    holdout_mask = medians.index.get_level_values("epoch_second") % 5 == 0
    design_matrix = np.column_stack([np.ones(len(speed)), speed, load, speed * load])
    train_mask = ~holdout_mask & ~np.isnan(fuel)

    result = to_pandas_by_second(models.fuel_rate_model(spark, data_dir))
    assert (
        result.index.equals(medians.index)
        and (result["held_out"] == holdout_mask).all()
    )
    np.testing.assert_allclose(result["fuel_rate"], fuel)
    expected = (
        design_matrix @ np.linalg.lstsq(design_matrix[train_mask], fuel[train_mask])[0]
    )
    np.testing.assert_allclose(result["predicted_rate"], expected, atol=1e-6)


@pytest.mark.parametrize(
    "levels, predicted",
    [
        ([(800, 10, 5), (900, 20)], None),
        ([(800, 10), (900, 20, 7)], 7.0),
        ([(1, 2), (900, 20, 6), (900, 20, 8)], 7.0),
    ],
)
def test_fuel_model_handles_insufficient_training_data(spark, levels, predicted):
    samples = create_per_second_signals_df(
        spark, ["engine_speed", "engine_load", "fuel_rate"], levels
    )
    assert collect_sorted_rows(predict_fuel_rate(samples), "predicted_rate") == [
        (predicted,)
    ] * len(levels)


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    medians = read_pivoted_signals(data_dir, CORE_SIGNALS)
    centred = (medians - medians.mean()).to_numpy()
    expected = (centred @ np.linalg.inv(medians.cov()) * centred).sum(axis=1)

    result = to_pandas_by_second(models.anomalous_seconds(spark, data_dir))
    assert result.index.equals(medians.index)
    np.testing.assert_allclose(result["anomaly_score"], expected)
    assert (result["is_anomaly"] == (expected > 20.515)).all()


@pytest.mark.parametrize("fifth", [lambda row: 0.1, lambda row: 0.3 * row[0] - row[1]])
def test_anomaly_scores_are_null_for_singular_covariance(spark, fifth):
    rows = [[*row, fifth(row)] for row in np.random.default_rng(0).random((40, 4))]
    scores = detect_anomalies(create_per_second_signals_df(spark, CORE_SIGNALS, rows))
    assert (
        collect_sorted_rows(scores, "anomaly_score", "is_anomaly")
        == [(None, None)] * 40
    )


def test_regime_inertia_is_comparable_to_best_reference_kmeans_run(spark, data_dir):
    medians = read_pivoted_signals(data_dir, SIGNALS)
    result = to_pandas_by_second(models.operating_regimes(spark, data_dir))
    assert result.index.equals(medians.index)
    np.testing.assert_allclose(result[list(SIGNALS)], medians)
    points = ((medians - medians.mean()) / medians.std()).to_numpy()

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed):
        labels = (
            ((points[:, None] - np.random.default_rng(seed).choice(points, 4)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(100):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    regimes = result["regime"].to_numpy()
    assert set(regimes) == {0, 1, 2, 3}
    assert (compute_squared_distances(regimes).argmin(axis=1) == regimes).mean() >= 0.98
    assert compute_squared_distances(regimes)[
        np.arange(len(regimes)), regimes
    ].sum() <= 1.05 * min(map(compute_kmeans_inertia, range(10)))


@pytest.mark.parametrize(
    "speeds, regimes",
    [([800] * 3, 1), ([800, 900, 800], 2), ([800, 800.1, 800.2, 6000, 800], 4)],
)
def test_regime_clustering_handles_few_distinct_points(spark, speeds, regimes):
    result = cluster_operating_regimes(
        create_per_second_signals_df(
            spark, SIGNALS, [(speed, 0.1, 0) for speed in speeds]
        )
    )
    assignments = set(collect_sorted_rows(result, "engine_speed", "regime"))
    assert len(assignments) == len({regime for _, regime in assignments}) == regimes


def test_each_second_gets_first_label_and_prediction_from_training_classes(
    spark, data_dir
):
    result = models.activity_classifier(spark, data_dir)
    assert_matches_sql(
        result.drop("predicted_activity"), data_dir, load_sql("marked_seconds")
    )
    training_set = result.where("marked_activity IS NOT NULL AND NOT held_out")
    assert set(collect_sorted_rows(result, "predicted_activity")) <= set(
        collect_sorted_rows(training_set, "marked_activity")
    )


def test_activity_classifier_meets_holdout_accuracy_threshold(spark, large_dir):
    predictions = models.activity_classifier(spark, large_dir)
    assert (
        compute_holdout_accuracy(predictions, "marked_activity", "predicted_activity")
        >= 0.85
    )


@pytest.mark.parametrize("label_id, predicted", [(5, None), (6, "work")])
def test_holdout_labels_are_excluded_from_training(spark, label_id, predicted):
    label = {
        "label_id": label_id,
        "file_name": "a.asc",
        "start_ats": 0,
        "end_ats": SECOND,
        "activity": "work",
    }
    samples = create_per_second_signals_df(
        spark, ["engine_speed", "ground_speed"], [(800, 0), (2000, 7)]
    )
    result = predict_activities(samples, table(spark, schemas.ACTIVITY_LABELS, [label]))
    assert collect_sorted_rows(result, "predicted_activity") == [(predicted,)] * 2


def test_bus_alias_inference_meets_holdout_accuracy_threshold(spark, large_dir):
    assert (
        compute_holdout_accuracy(
            models.infer_bus_alias(spark, large_dir), "listed_alias", "predicted_alias"
        )
        >= 0.85
    )


def test_discovery_detects_synthetic_fields(spark):
    rng, records = random.Random(4), []
    for i in range(1500):
        measurement = round(2000 + 1900 * math.sin(i / 90))
        angle = round(300 * math.sin(i / 25) + rng.gauss(0, 2))
        packed_bits = (
            i % 16
            | (i // 40 % 4) << 8
            | measurement << 16
            | angle % 2**16 << 32
            | 0xFF << 48
        )
        payload = list(packed_bits.to_bytes(7, "little"))
        payload.append(sum(payload) % 256)
        records += [
            make_frame(i * 100_000, payload, pgn=pgn)
            for pgn in ("0xD100", "0xf004", "0xEBFF")
        ]
    records += [
        make_frame(None, [1] * 8, pgn="0xD100"),
        make_frame(5, [300] * 8, pgn="0xD100"),
        make_frame(5, [1], pgn="0xD200"),
    ]
    dictionary = table(spark, schemas.DICTIONARY, [{"wire_pgn": "0xF004"}, {}])

    discovered = discover_signals(
        table(spark, schemas.FRAMES, records + records[:50]), dictionary
    )
    assert_same_rows(
        collect_sorted_rows(
            discovered, "pgn", "start_bit", "size_bits", "is_signed", "kind"
        ),
        [
            ("0xD100", 0, 4, False, "counter"),
            ("0xD100", 8, 2, False, "state"),
            ("0xD100", 16, 12, False, "measurement"),
            ("0xD100", 32, 16, True, "measurement"),
            ("0xD100", 56, 8, False, "checksum"),
            ("0xD200", None, None, None, "undetermined"),
        ],
    )


def test_discovery_recovers_withheld_definitions(spark, large_dir):
    discovered = discover_signals(
        read_table(spark, large_dir, "can_frames"), table(spark, schemas.DICTIONARY, [])
    )
    main_fields = read_table(spark, large_dir, "signal_dictionary").where(
        "software_program = 'alder' AND common_signal_name IN ('engine_speed', 'engine_load', 'torque_mode',"
        " 'ground_speed', 'gear', 'pto_state', 'fuel_rate', 'coolant_temp', 'steer_angle', 'latitude', 'longitude')"
    )
    expected = set(
        collect_sorted_rows(main_fields, "wire_pgn", "start_bit", "is_signed")
    )
    assert len(
        expected & set(collect_sorted_rows(discovered, "pgn", "start_bit", "is_signed"))
    ) >= 0.9 * len(expected)


def test_fault_risk_features_have_no_lookahead_leakage(spark):
    records = [
        sample("coolant_temp", i * SECOND // 2, float(i * i % 17))
        for i in range(1_180, 1_240)
    ]
    full_features, prefix_features = (
        collect_sorted_rows(build_risk_features(table(spark, schemas.SIGNALS, subset)))
        for subset in (records, records[:30])
    )
    assert full_features[:15] == prefix_features

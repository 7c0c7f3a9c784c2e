"""Tests that the models outperform their baselines on held-out data without label leakage."""

from dataclasses import replace
from datetime import date
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from keelbook.models import tracker_links
from keelbook.models.regression import FeatureSpec, RidgeRegression
from keelbook.plans import learning
from keelbook.plans.sql import reference_sql
from tests import worked_example
from tests.support import (
    read_sources,
    run_sql,
    sample_folder,
    collect_tuples,
    write_sources,
)


@pytest.fixture(scope="module")
def large():
    return sample_folder("sf0.1")


def test_claim_recovery_beats_flat_rate_baseline(spark, large):
    claims = learning.learn_claim_recovery(spark, large).toPandas()
    assert claims.predicted_share.between(0, 1).all()
    mse = ((claims.predicted_share - claims.actual_share) ** 2).mean()
    assert mse < 0.9 * ((0.72 - claims.actual_share) ** 2).mean()


def test_tce_forecast_beats_mean_baseline(spark, large):
    all_voyages = run_sql(large, reference_sql("dashboard_voyages"))
    train_tce = [
        row["tce_usd"] for row in all_voyages if row["cp_date"] < learning.CUTOFF
    ]
    predictions = learning.predict_voyage_tce(spark, large).toPandas()
    assert predictions.predicted_tce_usd.count() == len(all_voyages) - len(train_tce)
    mae = (predictions.predicted_tce_usd - predictions.tce_usd).abs().mean()
    assert (
        mae < 0.7 * (sum(train_tce) / len(train_tce) - predictions.tce_usd).abs().mean()
    )


def test_tce_forecast_beats_mean_baseline_with_earlier_cutoff(spark, large):
    cutoff, end = date(2023, 1, 1), date(2023, 12, 31)
    all_voyages = run_sql(large, reference_sql("dashboard_voyages"))
    train_tce = [row["tce_usd"] for row in all_voyages if row["cp_date"] < cutoff]
    backtest_period = replace(learning.REPORTING_PERIOD, end=end)
    predictions = learning.predict_voyage_tce(
        spark, large, cutoff=cutoff, selection=backtest_period
    ).toPandas()
    mae = (predictions.predicted_tce_usd - predictions.tce_usd).abs().mean()
    assert (
        mae < 0.8 * (sum(train_tce) / len(train_tce) - predictions.tce_usd).abs().mean()
    )


def test_dispute_scores_meet_auc_threshold_and_are_calibrated(spark, large):
    predictions = learning.predict_disputes(spark, large).toPandas()
    n_positive = predictions.disputed.sum()
    n_negative = (~predictions.disputed).sum()
    rank_sum = predictions.dispute_probability.rank()[predictions.disputed].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) > 0.72
    assert predictions.dispute_probability.mean() == pytest.approx(
        predictions.disputed.mean(), abs=0.02
    )


def test_link_model_beats_rule_based_matching(spark, large):
    links = learning.learn_tracker_matching(spark, large).toPandas()
    labelled = links.dropna(subset="known_voyage_id")
    n_correct = (labelled.predicted_voyage_id == labelled.known_voyage_id).sum()
    rule_matches = run_sql(large, reference_sql("best_matches"))
    rule_correct_row_nos = [
        row["row_no"] for row in rule_matches if row["voyage_id"] == row["voy_ref"]
    ]
    assert n_correct > labelled.row_no.isin(rule_correct_row_nos).sum()
    assert n_correct > 0.95 * labelled.predicted_voyage_id.count()
    assert links.row_no.is_unique


@pytest.fixture(scope="module")
def other_answers(awkward, tmp_path_factory):
    """Write a copy of the `awkward` tables with outcomes changed on and after the cutoff date."""
    tables = read_sources(awkward)
    holdout_ids = sorted(
        row["voyage_id"]
        for row in run_sql(awkward, reference_sql("first_voyages"))
        if (row["cp_date"] or date.min) >= learning.CUTOFF
    )
    overrides = {
        ("demurrage_claims", "voy_ref"): {"agreed_usd": "1", "status": "Agreed"},
        ("open_positions", "voy_ref"): {"voy_ref": holdout_ids[-1]},
        ("bunker_stems", "voyage_id"): {"total_cost_usd": 5e5},
    }
    for (table_name, key_col), values in overrides.items():
        for row in tables[table_name]:
            if (row[key_col] or "").strip() in holdout_ids:
                row.update(values)
    for row in tables["laytime_statements"]:
        if (row["nor_tendered"] or "").strip() >= learning.CUTOFF.isoformat():
            row["disputed"] = "Y"
    return write_sources(tmp_path_factory.mktemp("other_answers"), tables)


@pytest.mark.parametrize(
    "model",
    [
        learning.learn_claim_recovery,
        learning.predict_voyage_tce,
        learning.predict_disputes,
        learning.learn_tracker_matching,
    ],
)
def test_predictions_are_deterministic_and_ignore_holdout_labels(
    spark, awkward, other_answers, model
):
    original, relabelled = (
        {row[0]: row for row in model(spark, source).collect()}
        for source in (awkward, other_answers)
    )
    common_keys = original.keys() & relabelled.keys()
    assert len(common_keys) > 100
    assert any(original[key][-2] != relabelled[key][-2] for key in common_keys)
    assert all(original[key][-1] == relabelled[key][-1] for key in common_keys)
    assert len({original[key][-1] for key in common_keys}) > 50


def test_claim_recovery_falls_back_to_flat_rate_without_training_data(spark, tmp_path):
    source = write_sources(tmp_path, worked_example.tables())
    claims_df = learning.learn_claim_recovery(spark, source, cutoff=date(2020, 1, 1))
    assert collect_tuples(claims_df) == [("V000002", 10_000, None, 0.72)]


def test_regression_fits_small_training_set(spark):
    train_df = spark.createDataFrame(
        [(0.0, 1.0), (1.0, 3.0), (2.0, 5.0)], "x double, y double"
    )
    model = RidgeRegression(
        train_df, col("y"), FeatureSpec({"x": col("x")}), binary=False, fallback=0
    )
    assert collect_tuples(model.predict(train_df, "predicted", 2), "predicted") == [
        (1,),
        (3,),
        (5,),
    ]


def test_link_model_distinguishes_similar_voyages_by_quantity(spark, tmp_path):
    """Each vessel's voyages differ only in quantity. Most vessels have three; one has 10,000."""
    quantities_by_vessel = {
        f"Tarn Ship{n}": [80_000, 100_000, 120_000] for n in range(30)
    }
    quantities_by_vessel["Tarn Tbn"] = range(50_000, 250_000, 20)
    voyages = [
        worked_example.voyage(
            f"{vessel}/{tonnes}", vessel_name=vessel, cargo_qty_mt=float(tonnes)
        )
        for vessel, quantities in quantities_by_vessel.items()
        for tonnes in quantities
    ]
    labelled = [
        worked_example.make_position(
            vessel=row["vessel_name"],
            qty_mt=str(row["cargo_qty_mt"] + 3),
            voy_ref=row["voyage_id"],
        )
        for row in voyages[3:90] + voyages[90::100]
    ]
    unlabelled = [
        worked_example.make_position(vessel="Tarn Ship0", qty_mt="101,000"),
        worked_example.make_position(vessel="Tarn Tbn", qty_mt="151,243"),
    ]
    source = write_sources(
        tmp_path, {"voyages": voyages, "open_positions": unlabelled + labelled}
    )
    links_df = learning.learn_tracker_matching(spark, source)
    assert collect_tuples(links_df) == [
        (1, None, "Tarn Ship0/100000"),
        (2, None, "Tarn Tbn/151240"),
    ]


def test_link_model_finds_voyage_despite_similar_or_missing_quantities(spark, tmp_path):
    """Vessels share a route and have similar cargo quantities. The typos are synthetic."""
    vessels = [
        f"Tarn {letter.upper()}{letter * 5}" for letter in "abcdefghijklmnopqrst"
    ]
    voyages = [
        worked_example.voyage(
            vessel, vessel_name=vessel, cargo_qty_mt=100_000.0 + 500 * n
        )
        for n, vessel in enumerate(vessels)
    ]
    noisy_positions = [
        worked_example.make_position(
            vessel=name_variant, qty_mt=tonnes, disch_port=port, voy_ref=vessel
        )
        for n, vessel in enumerate(vessels)
        for name_variant in (vessel, vessel[:-1], vessel[:-1] + "z")
        for tonnes in (None, str(102_000 + 500 * n))
        for port in ("Beta", "Delta")
    ]
    unlabelled = [
        row | {"voy_ref": None}
        for row in noisy_positions
        if row["voy_ref"] == vessels[9]
    ]
    unlabelled.append(
        worked_example.make_position(
            vessel=vessels[9][:-1], charterer=None, qty_mt="106,500"
        )
    )
    labelled = [row for row in noisy_positions if row["voy_ref"] != vessels[9]]
    source = write_sources(
        tmp_path, {"voyages": voyages, "open_positions": unlabelled + labelled}
    )
    links_df = learning.learn_tracker_matching(spark, source)
    assert collect_tuples(links_df, "predicted_voyage_id") == [(vessels[9],)] * len(
        unlabelled
    )


@pytest.fixture
def nominees(monkeypatch):
    """Capture the (`row_no`, `voyage_id`) candidate pairs passed to the link model."""
    captured_pairs = []
    generate_candidates = tracker_links._nominees

    def capture_candidates(*args):
        pairs_df = generate_candidates(*args)
        captured_pairs.extend(collect_tuples(pairs_df, "row_no", "voyage_id"))
        return pairs_df

    monkeypatch.setattr(tracker_links, "_nominees", capture_candidates)
    return captured_pairs


def test_link_model_avoids_cross_join_on_high_volume_route(spark, tmp_path, nominees):
    """Many vessels share one charterer and route. The names and typos are synthetic."""
    vessels = [f"Tarn {sha256(str(n).encode()).hexdigest()[:12]}" for n in range(300)]
    voyages = [
        worked_example.voyage(
            vessel, vessel_name=vessel, cargo_qty_mt=100_000.0 + 50 * n
        )
        for n, vessel in enumerate(vessels)
    ]
    positions = [
        worked_example.make_position(
            vessel=vessel[:-1] if n % 2 else vessel,
            qty_mt=str(101_010 + 50 * n) if n % 3 else None,
            voy_ref=vessel if n >= 30 else None,
        )
        for n, vessel in enumerate(vessels)
    ]
    source = write_sources(tmp_path, {"voyages": voyages, "open_positions": positions})
    links_df = learning.learn_tracker_matching(spark, source)
    assert collect_tuples(links_df, "row_no", "predicted_voyage_id") == list(
        enumerate(vessels[:30], 1)
    )
    assert len(nominees) <= 3 * len(positions)


def test_candidates_include_better_field_matches_despite_closer_quantities(
    spark, tmp_path, nominees
):
    """One placeholder vessel name appears on many routes. The typo is synthetic."""

    def make_voyage(voyage_id, **overrides):
        return worked_example.voyage(
            voyage_id, vessel_name="Tarn Tbn", load_port=voyage_id, **overrides
        )

    voyages = [
        *(
            make_voyage(f"V{n}", cargo_grade="Heavy", cargo_qty_mt=99_005.0 + 10 * n)
            for n in range(200)
        ),
        make_voyage("same grade", discharge_port="Delta", cargo_qty_mt=120_000.0),
        make_voyage("unweighed", cargo_grade="Heavy", cargo_qty_mt=None),
    ]
    positions = [
        worked_example.make_position(vessel="Tarn Tbm", qty_mt=qty)
        for qty in ("100,000", None)
    ]
    source = write_sources(tmp_path, {"voyages": voyages, "open_positions": positions})
    learning.learn_tracker_matching(spark, source)
    assert nominees == [
        *((1, voyage_id) for voyage_id in ("V100", "V99", "same grade", "unweighed")),
        *((2, voyage_id) for voyage_id in ("V0", "same grade")),
    ]


def test_preaggregating_training_rows_does_not_change_predictions(spark):
    train_df = spark.range(2000).selectExpr("id % 7 AS x", "id % 11 < id % 7 AS y")

    def fit_predict(discrete):
        features = FeatureSpec(numbers={"x": col("x")}, discrete=discrete)
        model = RidgeRegression(train_df, col("y"), features, binary=True, fallback=0.0)
        return collect_tuples(
            model.predict(train_df.select("x").distinct(), "predicted", 6)
        )

    assert fit_predict(True) == fit_predict(False)

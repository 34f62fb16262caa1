"""Tests that check the predictive models' holdout accuracy and compare the fitted plans with brute-force results."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, when

from faretide.functions import clock
from faretide.functions.arithmetic import cast_decimals_to_double
from faretide.jobs.fact import FactTable
from faretide.models import cancellation, churn, demand, surge_context
from faretide.models.holdout import model_store
from faretide.plans.catalog import PLANS
from faretide.plans.modelling import DEFAULT_CUTOFF as CUTOFF
from faretide.sources.tables import read_table
from tests import planted_data
from tests.support import collect_column, make_input_table, typed


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("planted")
    planted_data.write_tables(folder)
    FactTable(spark, str(folder)).build_from(str(folder))
    return str(folder)


@pytest.fixture(scope="module", params=["planted_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rides(spark, data_dir):
    return FactTable(spark, data_dir).rides()


@pytest.fixture(scope="module")
def table(rides) -> pd.DataFrame:
    return (
        cast_decimals_to_double(rides)
        .toPandas()
        .assign(is_history=lambda pdf: pdf.request_timestamp < str(CUTOFF))
    )


def auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (~labels).sum()
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_cancellation_model_is_calibrated_and_beats_multiplier_baseline(
    spark, rides, table, warehouse
):
    result = cancellation.train_and_score(rides, CUTOFF, warehouse)
    holdout = table[~table.is_history & table.ride_status.notna()]
    scores = holdout.merge(
        result.rows.toPandas(), on="ride_id", how="outer", validate="1:1"
    )
    assert scores.cancel_probability.between(0, 1).all() and len(scores) == len(holdout)
    assert (scores.cancelled == (scores.ride_status == "Cancelled_By_Rider")).all()
    assert result.quality == pytest.approx(
        {
            "scored": len(scores),
            "auc": auc(scores.cancelled, scores.cancel_probability),
            "baseline_auc": auc(scores.cancelled, scores.surge_multiplier),
            "mean_probability": scores.cancel_probability.mean(),
            "actual_share": scores.cancelled.mean(),
        }
    )
    assert result.quality["auc"] > result.quality["baseline_auc"]
    assert result.quality["mean_probability"] == pytest.approx(
        result.quality["actual_share"], abs=0.025
    )

    model_commit = model_store(spark, warehouse, "cancellation").latest()
    assert model_commit.read_note("quality") == result.quality
    assert LogisticRegressionModel.load(
        f"{model_commit.path}/model"
    ).numFeatures == len(cancellation.features())


def test_churn_model_is_calibrated_and_beats_recency_baseline(rides, table, warehouse):
    scores = (
        churn.train_and_score(rides, CUTOFF, warehouse)
        .rows.toPandas()
        .set_index("rider_id")
        .sort_index()
    )
    history = table[table.is_history].groupby("rider_id").request_timestamp
    assert scores.past_rides.to_dict() == history.size().to_dict()
    assert (
        scores.churned != scores.index.isin(table[~table.is_history].rider_id)
    ).all()
    assert auc(scores.churned, scores.churn_probability) > auc(
        scores.churned, -history.max().rank()
    )
    assert scores.churn_probability.mean() == pytest.approx(
        scores.churned.mean(), abs=0.08
    )


def test_surge_model_beats_mean_baseline(rides, table, warehouse):
    result = surge_context.train_and_score(rides, CUTOFF, warehouse)
    scores = cast_decimals_to_double(result.rows).toPandas()
    model_rmse = rmse(scores.surge_multiplier - scores.predicted_surge)
    baseline_rmse = rmse(
        scores.surge_multiplier - table[table.is_history].surge_multiplier.mean()
    )
    assert sorted(scores.ride_id) == sorted(table[~table.is_history].ride_id)
    assert (scores.predicted_surge >= 1).all() and model_rmse <= 0.75 * baseline_rmse
    assert result.quality == pytest.approx(
        {"scored": len(scores), "rmse": model_rmse, "baseline_rmse": baseline_rmse}
    )


def test_demand_forecast_beats_seasonal_naive_baseline(
    spark, rides, table, data_dir, warehouse
):
    zones = read_table(spark, data_dir, "zones_dim")
    result = demand.train_and_forecast(rides, zones, CUTOFF, warehouse)
    forecast = result.rows.toPandas()
    counts = table.groupby(["zone_id", table.request_timestamp.dt.floor("h")]).size()

    def get_request_counts(hours):
        return counts.reindex(zip(forecast.zone_id, hours), fill_value=0).to_numpy()

    assert (
        len(forecast.drop_duplicates(["zone_id", "hour_start"]))
        == len(forecast)
        == 168 * zones.count()
    )
    assert (forecast.actual_requests == get_request_counts(forecast.hour_start)).all()
    model_rmse = rmse(forecast.actual_requests - forecast.forecast_requests)
    baseline_rmse = rmse(
        forecast.actual_requests
        - get_request_counts(forecast.hour_start - timedelta(weeks=1))
    )
    assert (forecast.forecast_requests >= 0).all() and model_rmse <= 0.9 * baseline_rmse
    assert result.quality == pytest.approx(
        {"scored": len(forecast), "rmse": model_rmse, "baseline_rmse": baseline_rmse}
    )


def forecast_two_zones(rides, cutoff, warehouse):
    zones = make_input_table(
        rides.sparkSession,
        "zones_dim",
        [{"zone_id": "Z1"}, {"zone_id": "new", "zone_type": "Port"}],
    )
    return demand.train_and_forecast(rides, zones, cutoff, warehouse)


# Holdout column overrides for each model. They must not leak into its predictions.
LEAKAGE_OVERRIDES = {
    cancellation.train_and_score: {
        "ride_status": "Cancelled_By_Rider",
        "cancel_reason": "Other",
        "driver_id": None,
    },
    churn.train_and_score: {"rider_id": "P1", "ride_status": "Completed"},
    surge_context.train_and_score: {
        "surge_multiplier": 3,
        "dsr": 9,
        "final_fare": 1,
        "driver_eta_min": 1,
    },
    forecast_two_zones: {"zone_id": "new"},
}
MODEL_NAMES = ["cancellation", "churn", "surge", "demand"]


@pytest.mark.parametrize("train", LEAKAGE_OVERRIDES, ids=MODEL_NAMES)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, warehouse, train
):
    def train_and_predict(df):
        scores = train(df, CUTOFF, warehouse).rows
        return collect_column(scores.orderBy(*scores.columns[:2]), scores.columns[-1])

    edge_case_rides = FactTable(spark, awkward_dir).rides().dropna(subset="ride_status")
    in_holdout = col("request_timestamp") >= clock.timestamp_literal(CUTOFF)
    overrides = {
        name: when(in_holdout, value).otherwise(col(name))
        for name, value in LEAKAGE_OVERRIDES[train].items()
    }
    expected = train_and_predict(edge_case_rides)
    assert len(set(expected)) > 1 and np.isfinite(expected).all()
    assert train_and_predict(edge_case_rides.withColumns(overrides)) == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("train", LEAKAGE_OVERRIDES, ids=MODEL_NAMES)
def test_models_predict_with_little_or_no_training_data(spark, warehouse, train):
    unknown_features = {
        "zone_id": None,
        "zone_type": "Port",
        "driver_eta_min": None,
        "weather_flag": None,
    }
    history = (
        [{"request_timestamp": "2025-04-06 10:00:00"}]
        if train is churn.train_and_score
        else []
    )
    result = train(
        typed(
            spark,
            *history,
            {"request_timestamp": "2025-04-07 00:00:00", **unknown_features},
        ),
        CUTOFF,
        warehouse,
    )
    predictions = collect_column(result.rows, result.rows.columns[-1])
    assert predictions and all(0 <= prediction <= 1 for prediction in predictions)


def test_response_curves_recover_ground_truth_slopes(spark, planted_dir):
    slopes = dict(
        PLANS["cancel_response_curve"](spark, planted_dir)
        .select("zone_type", "slope")
        .collect()
    )
    assert slopes == pytest.approx(
        {
            name: zone_type.cancel_slope
            for name, zone_type in planted_data.ZONE_TYPES.items()
        },
        abs=0.6,
    )


def test_optimal_caps_match_brute_force_repricing(spark, data_dir, table):
    curves = PLANS["cancel_response_curve"](spark, data_dir).toPandas()
    caps = (
        PLANS["optimal_surge_caps"](spark, data_dir)
        .toPandas()
        .sort_values("cap_tenths")
    )
    valid_rides = table[table.ride_status.notna() & (table.surge_multiplier > 0)]
    ride_counts = valid_rides.zone_type.value_counts()
    assert (
        set(curves.zone_type)
        == set(caps.zone_type)
        == set(ride_counts[ride_counts >= 100].index)
    )

    for curve in curves.itertuples():
        group_rides = valid_rides[valid_rides.zone_type == curve.zone_type]
        group_caps = caps[caps.zone_type == curve.zone_type]
        quoted_surge = group_rides.surge_multiplier.to_numpy()
        is_cancelled = (group_rides.ride_status != "Completed").to_numpy()
        residual = is_cancelled - 1 / (
            1 + np.exp(-curve.intercept - curve.slope * quoted_surge)
        )
        assert (curve.rides, curve.cancelled_rides) == (
            len(group_rides),
            is_cancelled.sum(),
        )
        assert (residual.sum(), residual @ quoted_surge) == pytest.approx(
            (0, 0), abs=1e-7
        )

        capped_surge = np.minimum(quoted_surge, np.arange(10, 31)[:, None] / 10)
        cancel_probability = 1 / (
            1 + np.exp(-curve.intercept - curve.slope * capped_surge)
        )
        revenue = (
            group_rides.final_fare.to_numpy()
            * capped_surge
            / quoted_surge
            * (1 - cancel_probability)
        ).sum(axis=1)
        assert group_caps.expected_revenue.to_numpy() == pytest.approx(revenue)
        assert group_caps.expected_cancel_pct.to_numpy() == pytest.approx(
            100 * cancel_probability.mean(axis=1)
        )
        assert list(group_caps.cap_tenths[group_caps.is_best]) == [
            10 + np.argmax(revenue >= 0.999 * revenue.max())
        ]


def test_zone_clusters_converge_and_explain_profile_variance(spark, data_dir, table):
    zones = (
        PLANS["zone_profile_clusters"](spark, data_dir)
        .toPandas()
        .set_index("zone_id")
        .sort_index()
    )
    counts = pd.crosstab(table.zone_id, table.request_timestamp.dt.hour).loc[
        lambda pdf: pdf.sum(axis=1) >= 50
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(zones.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert zones.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict() and list(
        centroids.index
    ) == [0, 1, 2, 3, 4]
    assert zones.distance.to_numpy() == pytest.approx(distances.min(axis=1), abs=1e-9)
    assert (zones.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    shares = PLANS["zone_cluster_profiles"](spark, data_dir).orderBy(
        "cluster_no", "hour_of_day"
    )
    assert collect_column(shares, "share") == pytest.approx(
        centroids.to_numpy().ravel()
    )


def test_adjusted_elasticity_matches_dummy_variable_regression(spark, awkward_dir):
    panel = (
        PLANS["zone_hour_panel"](spark, awkward_dir)
        .toPandas()
        .query("avg_drivers_online > 0 and avg_surge > 0")
    )
    zone_dummies = pd.get_dummies(panel.zone_id)
    hour_dummies = pd.get_dummies(panel.hour_start)
    design = np.column_stack([np.log(panel.avg_surge), zone_dummies, hour_dummies])
    slope = np.linalg.lstsq(design, np.log(panel.avg_drivers_online))[0][0]
    actual = PLANS["supply_elasticity_adjusted"](spark, awkward_dir).first()
    assert tuple(actual) == pytest.approx(
        (slope, len(panel), zone_dummies.shape[1], hour_dummies.shape[1]), rel=1e-9
    )


def test_surge_baseline_uses_unclipped_mean(spark, warehouse):
    rides = typed(
        spark,
        {},
        {"surge_multiplier": "21"},
        {"request_timestamp": f"{CUTOFF} 10:00:00"},
    )
    assert (
        surge_context.train_and_score(rides, CUTOFF, warehouse).quality["baseline_rmse"]
        == 10
    )

"""Tests that check the iterative fits against dense linear algebra and their defining equations."""

import numpy as np
import pytest

from faretide.operators.clustering import k_means
from faretide.operators.fixed_effects import fit_two_way_fixed_effects
from faretide.operators.logistic import fit_logistic_curves
from faretide.sources.scratch import inline_table
from tests.support import assert_same_rows, rows


def fit_panel(spark, observations):
    panel = inline_table(
        spark, observations, "unit int, period bigint, x double, y double"
    )
    return fit_two_way_fixed_effects(panel, y="y", x="x", unit="unit", period="period")


def slope_with_dummies(observations):
    unit, period, x, y = np.array(observations).T
    design = np.column_stack(
        [x, unit[:, None] == np.unique(unit), period[:, None] == np.unique(period)]
    )
    return np.linalg.lstsq(design, y)[0][0]


PANEL_SHAPES = {
    "gappy": lambda unit, period: (unit * 7 + period * 3) % 5 > 1,
    "chained": lambda unit, period: 0 <= period - 2 * unit < 4,
    "two islands and a lone row": lambda unit, period: (
        period == 29 if unit == 0 else (unit < 6) == (period < 15)
    ),
}


@pytest.mark.parametrize("shape", PANEL_SHAPES)
def test_fixed_effects_slope_matches_dummy_variable_regression(spark, shape):
    rng = np.random.default_rng(3)
    panel_keys = [
        (unit, period)
        for unit in range(12)
        for period in range(30)
        if PANEL_SHAPES[shape](unit, period)
    ]
    xs = [unit / 4 + period / 9 + rng.normal() for unit, period in panel_keys]
    observations = [
        (u, p, x, 0.3 * x + u * u + np.sin(p) + rng.normal())
        for (u, p), x in zip(panel_keys, xs)
    ]
    fit = fit_panel(spark, observations)
    assert fit.slope == pytest.approx(slope_with_dummies(observations), rel=1e-9)
    assert fit[1:] == (len(observations), 12, len({period for _, period in panel_keys}))


@pytest.mark.parametrize(
    "cells",
    [
        [],
        [(1, 1, 2.0, 3.0)],
        [(u, p, 0.0, float(u * p)) for u in range(3) for p in range(3)],
        [
            (u, p, 0.1 * u + 0.7 * p, float(u * p))
            for u in range(4)
            for p in range(5)
            if u != p
        ],
    ],
)
def test_slope_is_none_when_x_is_collinear_with_fixed_effects(spark, cells):
    assert fit_panel(spark, cells).slope is None


def fit_curves(spark, groups):
    records = [
        (name, *observation) for name, group in groups.items() for observation in group
    ]
    df = inline_table(spark, records, "g string, x double, n bigint, k bigint")
    return {
        row[0]: row[3:]
        for row in rows(fit_logistic_curves(df, by="g", x="x", trials="n", events="k"))
    }


def test_logistic_curves_solve_the_likelihood_equations(spark):
    groups = {
        "ordinary": [(1.0, 900, 50), (1.5, 300, 60), (2.0, 100, 45), (3.0, 10, 9)],
        "flat": [(1.0, 10, 5), (2.0, 10, 5)],
        "nearly separated": [
            (1.0, 10**6, 0),
            (1.49, 1, 1),
            (1.51, 1, 0),
            (2.0, 10**6, 10**6),
        ],
        "overshoots": [(1.0, 10**5, 10), (3.0, 10, 9)],
        "wild value": [(1.0, 500, 50), (2.0, 500, 250), (1e9, 1, 1)],
    }
    for name, (intercept, slope) in fit_curves(spark, groups).items():
        x, n, k = np.array(groups[name]).T
        residual = k - n / (1 + np.exp(-intercept - slope * x))
        assert (residual.sum(), residual @ x) == pytest.approx((0, 0), abs=1e-7), name


def test_logistic_coefficients_are_null_without_finite_estimate(spark):
    groups = {
        "no events": [(1.0, 5, 0), (2.0, 5, 0)],
        "only events": [(1.0, 5, 5), (2.0, 5, 5)],
        "one x": [(1.0, 5, 2)],
        "separated": [(1.0, 5, 5), (2.0, 5, 0)],
        "touching": [(1.0, 5, 0), (2.0, 5, 2), (3.0, 5, 5)],
    }
    assert fit_curves(spark, groups) == dict.fromkeys(groups, (None, None))


def make_points(spark, vectors):
    return inline_table(
        spark,
        list(enumerate(np.array(vectors, float).tolist())),
        "id int, v array<double>",
    )


def test_k_means_converges_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(5)
    vectors = np.repeat(np.eye(4), [500, 400, 200, 50], axis=0) + rng.normal(
        0, 0.15, (1150, 4)
    )
    assignments, centroids = k_means(make_points(spark, vectors), "v", 4)
    _, clusters, distances = np.array(
        sorted(rows(assignments, "id", "cluster_no", "distance"))
    ).T

    assert centroids == pytest.approx(
        np.array(
            [vectors[clusters == cluster_no].mean(axis=0) for cluster_no in range(4)]
        )
    )
    assert distances == pytest.approx(
        np.linalg.norm(vectors[:, None] - centroids, axis=2).min(axis=1)
    )
    assert sorted(centroids.argmax(axis=1)) == [0, 1, 2, 3]
    repartitioned_assignments, _ = k_means(
        make_points(spark, vectors).repartition(5), "v", 4
    )
    assert_same_rows(
        rows(repartitioned_assignments, "id", "cluster_no"),
        rows(assignments, "id", "cluster_no"),
    )


@pytest.mark.parametrize(
    ("vectors", "clusters"), [([], 0), ([[1, 0]] * 3, 1), ([[1, 0], [0, 1], [1, 0]], 2)]
)
def test_k_means_returns_one_cluster_per_distinct_vector_when_fewer_than_k(
    spark, vectors, clusters
):
    assignments, centroids = k_means(make_points(spark, vectors), "v", 5)
    assert len(centroids) == clusters
    assert set(rows(assignments, "cluster_no", "distance")) == {
        (cluster_no, 0.0) for cluster_no in range(clusters)
    }


def test_k_means_initialization_finds_small_distant_cluster(spark):
    centres = np.repeat([[0, 0], [1, 1], [90, 0]], [4000, 4000, 2], axis=0)
    vectors = np.random.default_rng(1).normal(centres, 0.1)
    assignments, _ = k_means(make_points(spark, vectors), "v", 3)
    assert sorted(rows(assignments.groupBy("cluster_no").count(), "count")) == [
        (2,),
        (4000,),
        (4000,),
    ]

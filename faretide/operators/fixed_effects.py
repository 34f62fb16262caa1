"""Two-way (unit and period) fixed effects regression on an unbalanced panel.

By the Frisch-Waugh-Lovell theorem, the slope can be estimated from the residuals of x and y after
removing the fixed effects. Unit effects are removed exactly, by demeaning each unit within its
partition. Period effects are solved by the conjugate gradient method, one Spark pass per iteration.
This scales to billions of units: only vectors with one entry per period, whose length is bounded
by the date range, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from faretide.errors import ConvergenceError

_TOLERANCE = 1e-10
# x is collinear with the fixed effects if less than this fraction of its sum of squares remains.
_COLLINEARITY_TOLERANCE = 1e-14


class TwoWayFit(NamedTuple):
    """The fitted slope (None if x is collinear with the fixed effects) and the panel dimensions."""

    slope: float | None
    rows: int
    units: int
    periods: int


def fit_two_way_fixed_effects(
    panel: DataFrame, *, y: str, x: str, unit: str, period: str
) -> TwoWayFit:
    """Fit `y = slope * x + a[unit] + b[period]` by least squares. Each (unit, period) pair must be unique."""
    df = panel.select(unit, period, x, y).toDF("unit", "period", "x", "y")
    # Cache the rows partitioned and sorted by unit, so each iteration shuffles only the per-period sums.
    df = df.repartition("unit").sortWithinPartitions("unit").persist()
    try:
        return _fit(df)
    finally:
        df.unpersist()


def _fit(panel: DataFrame) -> TwoWayFit:
    period_sums = _sum_by_period(_demean_by_unit(panel, col("x"), col("y")))
    if not period_sums.num_rows:
        return TwoWayFit(None, 0, 0, 0)

    def with_intercepts(intercepts: np.ndarray) -> DataFrame:
        table = pa.table(
            {
                "period": period_sums["period"],
                "for_x": intercepts[:, 0],
                "for_y": intercepts[:, 1],
            }
        )
        return panel.join(panel.sparkSession.createDataFrame(table), "period")

    def matvec(intercepts: np.ndarray) -> np.ndarray:
        return _as_matrix(
            _sum_by_period(
                _demean_by_unit(with_intercepts(intercepts), col("for_x"), col("for_y"))
            )
        )

    stats = panel.agg(
        count_distinct("unit"), F.sum(col("x") ** 2), F.sum(col("y") ** 2)
    ).first()
    num_units = stats[0]
    sum_squares = np.array(stats[1:])
    rows_per_period = period_sums["rows"].to_numpy()
    intercepts = _solve_conjugate_gradient(
        matvec, _as_matrix(period_sums), rows_per_period, _TOLERANCE**2 * sum_squares
    )

    residuals = _demean_by_unit(
        with_intercepts(intercepts), col("x") - col("for_x"), col("y") - col("for_y")
    )
    xx, xy = residuals.agg(
        F.sum(col("x") * col("x")), F.sum(col("x") * col("y"))
    ).first()
    slope = xy / xx if xx > _COLLINEARITY_TOLERANCE * sum_squares[0] else None
    return TwoWayFit(slope, int(rows_per_period.sum()), num_units, period_sums.num_rows)


def _demean_by_unit(panel: DataFrame, x: Column, y: Column) -> DataFrame:
    window = Window.partitionBy("unit")
    return panel.select(
        "period",
        (x - avg(x).over(window)).alias("x"),
        (y - avg(y).over(window)).alias("y"),
    )


def _sum_by_period(panel: DataFrame) -> pa.Table:
    sums = panel.groupBy("period").agg(
        count("*").alias("rows"), F.sum("x").alias("x"), F.sum("y").alias("y")
    )
    return sums.toArrow().sort_by("period")


def _as_matrix(sums: pa.Table) -> np.ndarray:
    return np.column_stack([sums["x"].to_numpy(), sums["y"].to_numpy()])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: np.ndarray,
) -> np.ndarray:
    """Solve `matvec(solution) = rhs` for each column, preconditioned by `diagonal`."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = np.zeros_like(rhs)
    previous_error = np.ones(rhs.shape[1])
    # Exact arithmetic would need at most one iteration per period.
    for _ in range(2 * len(rhs) + 10):
        preconditioned = residual / diagonal[:, None]
        error = (residual * preconditioned).sum(axis=0)
        active = error > tolerance
        if not active.any():
            return solution
        direction = np.where(
            active, preconditioned + direction * error / previous_error, 0
        )
        product = matvec(direction)
        step_size = np.divide(
            error,
            (direction * product).sum(axis=0),
            out=np.zeros_like(error),
            where=active,
        )
        solution += step_size * direction
        residual -= step_size * product
        previous_error = np.where(active, error, 1)
    raise ConvergenceError("the period intercepts did not settle")

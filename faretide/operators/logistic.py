"""Exact per-group logistic regression, with all groups fitted in the same passes.

MLlib fits one model per call. Here each Newton iteration is a single grouped aggregation, and the
coefficients stay in a DataFrame, so neither the size nor the number of groups is limited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log, log1p, try_divide, when

from faretide.errors import ConvergenceError
from faretide.sources.scratch import materialize

# A fit has converged once the absolute change in level plus the relative change in slope is within this.
# That final step is still applied, and Newton's method converges quadratically.
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def fit_logistic_curves(
    df: DataFrame, *, by: str, x: str, trials: str, events: str, min_trials: int = 1
) -> DataFrame:
    """Fit P(event) = sigmoid(intercept + slope * x) for each group by maximum likelihood.

    Each row of `df` represents `trials` observations at `x`, of which `events` are positive. `df` is
    read once per iteration, so it should be materialized. Group keys must not be null. Both coefficients
    are null if there is no finite estimate: one outcome is absent, or x separates the two outcomes.
    Returns `by`, the summed `trials` and `events`, `intercept` and `slope` for groups with at least `min_trials`.
    """
    df = df.select(
        by,
        col(x).cast("double").alias("x"),
        col(trials).alias("n"),
        col(events).alias("k"),
    )
    state = materialize(_init_state(df, by).filter(col("trials") >= min_trials))
    for _ in range(_MAX_ITERATIONS):
        unconverged = state.filter("moving")
        if unconverged.isEmpty():
            intercept = col("level") - col("slope") * col("centre")
            totals = col("trials").alias(trials), col("events").alias(events)
            return state.select(by, *totals, intercept.alias("intercept"), "slope")
        state = materialize(
            state.filter("not moving").unionByName(_newton_step(df, unconverged, by))
        )
    raise ConvergenceError(
        f"the logistic curves did not settle in {_MAX_ITERATIONS} steps"
    )


def _init_state(df: DataFrame, by: str) -> DataFrame:
    """Initialize each group at its overall event rate with zero slope. Log-odds are `level + slope * (x - centre)`."""
    x, n, k = col("x"), col("n"), col("k")
    positive_x = when(k > 0, x)
    negative_x = when(k < n, x)
    has_overlap = (F.max(positive_x) > F.min(negative_x)) & (
        F.max(negative_x) > F.min(positive_x)
    )
    return df.groupBy(by).agg(
        F.sum(n).alias("trials"),
        F.sum(k).alias("events"),
        (F.max(x) - F.min(x)).alias("width"),
        (F.sum(n * x) / F.sum(n)).alias("centre"),
        when(has_overlap, log(F.sum(k)) - log(F.sum(n - k))).alias("level"),
        when(has_overlap, 0.0).alias("slope"),
        lit(0.0).alias("level_step"),
        lit(0.0).alias("slope_step"),
        lit(float("inf")).alias("best_loss"),
        coalesce(has_overlap, lit(False)).alias("moving"),
    )


def _newton_step(df: DataFrame, state: DataFrame, by: str) -> DataFrame:
    """Take a full Newton step, or backtrack by half of the previous step if it increased the loss."""
    n = col("n")
    k = col("k")
    offset = col("offset")
    log_odds = col("log_odds")
    p, q = sigmoid(log_odds), sigmoid(-log_odds)
    residual, weight = k * q - (n - k) * p, n * p * q
    loss = n * log1p(exp(-F.abs(log_odds))) + when(log_odds > 0, n - k).otherwise(
        k
    ) * F.abs(log_odds)
    sums = (
        df.join(state, by)
        .withColumn("offset", col("x") - col("centre"))
        .withColumn("log_odds", col("level") + col("slope") * offset)
        .groupBy(*state.columns)
        .agg(
            F.sum(loss).alias("loss"),
            F.sum(residual).alias("r"),
            F.sum(residual * offset).alias("rx"),
            F.sum(weight).alias("w"),
            F.sum(weight * offset).alias("wx"),
            F.sum(weight * offset * offset).alias("wxx"),
        )
    )
    # Centering on the weighted mean makes the level and slope steps independent and well conditioned.
    shift = try_divide("wx", "w")
    level_step = try_divide("r", "w")
    slope_step = try_divide(
        col("rx") - shift * col("r"), col("wxx") - shift * col("wx")
    )
    improved = (col("loss") <= col("best_loss") * (1 + 1e-12)) & slope_step.isNotNull()
    step_size = F.abs(level_step) + F.abs(slope_step) / (
        F.abs("slope") + 1 / col("width")
    )
    full_step = {
        "centre": col("centre") + shift,
        "level": col("level") + col("slope") * shift + level_step,
        "slope": col("slope") + slope_step,
        "level_step": level_step,
        "slope_step": slope_step,
        "best_loss": col("loss"),
        "moving": step_size > _TOLERANCE,
    }
    backtrack = {
        "level": col("level") - col("level_step") / 2,
        "slope": col("slope") - col("slope_step") / 2,
        "level_step": col("level_step") / 2,
        "slope_step": col("slope_step") / 2,
    }
    updates = {
        c: when(improved, value).otherwise(backtrack.get(c, col(c)))
        for c, value in full_step.items()
    }
    return sums.withColumns(updates).select(*state.columns)

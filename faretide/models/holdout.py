"""Training and evaluation helpers shared by the predictive models."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    when,
)

from faretide.operators.ordered import with_running_totals
from faretide.sources.scratch import inline_table, materialize
from faretide.sources.store import CommitStore

# A classifier's feature expressions, keyed by name.
Features = Mapping[str, Column]


class ScoringResult(NamedTuple):
    """A model's persisted scores and its evaluation metrics on the holdout set."""

    rows: DataFrame
    quality: dict[str, float | None]


def model_store(spark: SparkSession, warehouse: str, name: str) -> CommitStore:
    """Return the commit store that holds a model's published versions."""
    return CommitStore(spark, f"{warehouse}/models/{name}")


def _feature_array(features: Features) -> Column:
    return array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features.values())
    )


def fit_classifier(
    examples: DataFrame, features: Features, label: Column, path: str
) -> LogisticRegressionModel:
    """Fit a logistic regression, save it to `path`, and return the reloaded copy. Null features are imputed as 0.

    Examples with identical features and label are first aggregated into one weighted row. With coarsely
    binned features, the cost of each optimiser iteration is then independent of the number of examples.
    """
    weighted = examples.groupBy(
        _feature_array(features).alias("values"), label.cast("double").alias("label")
    ).agg(count("*").cast("double").alias("weight"))
    # A pseudo-example of weight 0.5 per class keeps the fit defined when a class is missing or the input is empty.
    zeros = [0.0] * len(features)
    prior = inline_table(
        examples.sparkSession, [(zeros, 0.0, 0.5), (zeros, 1.0, 0.5)], weighted.schema
    )
    training_data = materialize(weighted.unionByName(prior)).withColumn(
        "features", array_to_vector("values")
    )
    LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5).fit(
        training_data
    ).save(path)
    return LogisticRegressionModel.load(path)


def with_probability(
    df: DataFrame, model: LogisticRegressionModel, features: Features, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    scored = model.transform(
        df.withColumn("features", array_to_vector(_feature_array(features)))
    )
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def evaluate_classifier(
    scored: DataFrame, label: str, probability: str, baseline: str
) -> dict[str, float | None]:
    """Compute the exact ROC AUC of the model and of ranking by `baseline`, along with calibration metrics."""
    rankings = {"auc": probability, "baseline_auc": baseline}
    counts_by_score = (
        scored.select(
            label,
            *(
                col(column).cast("double").alias(name)
                for name, column in rankings.items()
            ),
        )
        .unpivot(label, None, "ranking", "score")
        .groupBy("ranking", "score")
        .agg(
            count_if(label).cast("double").alias("hits"),
            count_if(~col(label)).alias("misses"),
        )
    )
    n_pos, n_neg = col("hits"), col("misses")

    def sum_for(ranking: str, value: Column) -> Column:
        return F.sum(when(col("ranking") == ranking, value))

    # Count concordant pairs: each positive against every lower-scored negative, with ties counting as half.
    concordant = n_pos * (col("misses_so_far") - n_neg / 2)
    n_scored = sum_for("auc", n_pos + n_neg)
    metrics = with_running_totals(
        counts_by_score, ["ranking"], ["score"], ["misses"]
    ).agg(
        coalesce(n_scored, lit(0)).cast("long").alias("scored"),
        *(
            try_divide(
                sum_for(name, concordant), sum_for(name, n_pos) * sum_for(name, n_neg)
            ).alias(name)
            for name in rankings
        ),
        (sum_for("auc", (n_pos + n_neg) * col("score")) / n_scored).alias(
            "mean_probability"
        ),
        (sum_for("auc", n_pos) / n_scored).alias("actual_share"),
    )
    return metrics.first().asDict()


def evaluate_regression(
    scored: DataFrame, actual: str, predicted: str, baseline: Column
) -> dict[str, float | None]:
    """Compute the root mean squared error (RMSE) of the model and of the `baseline` prediction."""

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((col(actual).cast("double") - prediction) ** 2))

    metrics = (
        count("*").alias("scored"),
        rmse(col(predicted)).alias("rmse"),
        rmse(baseline).alias("baseline_rmse"),
    )
    return scored.agg(*metrics).first().asDict()

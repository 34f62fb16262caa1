"""A multiplicative model for a positive target: a global mean times one factor per term.

A term is a set of key columns, such as zone type and hour. Each term's factors are stored in a separate
table, so the model scales to high-cardinality keys such as zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from faretide.functions.arithmetic import ratio
from faretide.operators.joins import join_lookup
from faretide.sources.store import Commit


@dataclass(frozen=True)
class Term:
    """A factor's grouping `keys`, and a `prior` pseudo-count of average observations that shrinks it toward 1."""

    name: str
    keys: Sequence[str]
    prior: float = 10.0


@dataclass(frozen=True)
class FactorModel:
    """A model whose factor tables are saved in a commit."""

    commit: Commit
    mean: float
    terms: Sequence[Term]

    @classmethod
    def fit(
        cls, training_data: DataFrame, terms: Sequence[Term], commit: Commit
    ) -> FactorModel:
        """Fit the model, save it to `commit`, and return the reloaded copy.

        Each row of `training_data` aggregates `observations` values that sum to `observed`. Terms are fitted
        sequentially, each to the residuals of the previous ones, so coarse-grained terms should come first.
        `training_data` is scanned once per term and should be materialized.
        """
        mean = (
            training_data.select(
                ratio(F.sum("observed"), F.sum("observations"))
            ).first()[0]
            or 0.0
        )
        for n_fitted, term in enumerate(terms):
            smoothing = term.prior * mean
            expected = F.sum(col("prediction") * col("observations"))
            factor = try_divide(
                F.sum("observed") + smoothing, expected + smoothing
            ).alias(f"{term.name}_factor")
            partial_predictions = cls(commit, mean, terms[:n_fitted]).predict(
                training_data
            )
            commit.write(
                f"model/{term.name}",
                partial_predictions.groupBy(*term.keys).agg(factor),
            )
        commit.write_note(
            "model", {"mean": mean, "terms": [vars(term) for term in terms]}
        )
        return cls.load(commit)

    @classmethod
    def load(cls, commit: Commit) -> FactorModel:
        """Load the model that `fit` saved to `commit`."""
        metadata = commit.read_note("model")
        return cls(
            commit, metadata["mean"], [Term(**term) for term in metadata["terms"]]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each `<term>_factor` and `prediction`, their product times the mean. Unseen keys get a factor of 1."""
        prediction = lit(self.mean)
        for term in self.terms:
            factor_col = f"{term.name}_factor"
            factors = self.commit.read(
                f"model/{term.name}",
                df.select(*term.keys, lit(1.0).alias(factor_col)).schema,
            )
            df = join_lookup(df, factors, term.keys).fillna({factor_col: 1.0})
            prediction *= col(factor_col)
        return df.withColumn("prediction", prediction)

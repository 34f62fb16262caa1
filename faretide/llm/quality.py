"""Score text quality using weak supervision.

Each rule votes good, votes bad or abstains. Spark counts the texts with each vote pattern.
From those counts alone, without labels, expectation-maximisation estimates each rule's accuracy
on good and on bad texts (the Dawid-Skene model). Texts are then filtered by their posterior probability
of being good, so a single unreliable rule cannot reject a text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, struct, try_divide, when

from faretide.errors import ConvergenceError
from faretide.llm.rows import unique_column_name, with_struct_fields
from faretide.llm.stages import store
from faretide.llm.text_measures import MEASURES, text_measures
from faretide.llm.workers import prepare_workers

GOOD, ABSTAIN, BAD = 1, 0, -1
# There are at most 3 ** MAX_RULES vote patterns, which bounds the table collected for fitting.
MAX_RULES = 12
# Prior mean for every rule accuracy and for the fraction of good texts, and its weight as a pseudo-count.
PRIOR_BELIEF, PRIOR_TEXTS = 0.8, 5.0
# Upper bound on a rule's estimated accuracy, however well it agrees with the other rules.
MAX_ACCURACY = 0.999


@dataclass(frozen=True)
class Rule:
    """A named labelling function that maps the struct of text metrics to GOOD, BAD or ABSTAIN."""

    name: str
    vote: Callable[[Column], Column]


def make_ratio_rule(
    name: str, numerator: str, denominator: str, good: float, bad: float, least: int
) -> Rule:
    """Build a rule on `numerator` / `denominator` that votes GOOD at or beyond `good` and BAD at or beyond `bad`.

    It abstains between the thresholds, and when the denominator is below `least`, as the sample is too small.
    """
    sign = math.copysign(1, bad - good)

    def vote(metrics: Column) -> Column:
        signed_ratio = when(
            metrics[denominator] >= least,
            sign * try_divide(metrics[numerator], metrics[denominator]),
        )
        return (
            when(signed_ratio <= sign * good, GOOD)
            .when(signed_ratio >= sign * bad, BAD)
            .otherwise(ABSTAIN)
        )

    return Rule(name, vote)


RULES = (
    make_ratio_rule("word_length", "word_chars", "n_words", good=10, bad=20, least=10),
    make_ratio_rule("symbols", "n_symbols", "n_words", good=0.02, bad=0.1, least=10),
    make_ratio_rule(
        "non_letters", "n_non_letters", "word_chars", good=0.15, bad=0.3, least=200
    ),
    make_ratio_rule(
        "letterless_words", "n_letterless_words", "n_words", good=0.1, bad=0.3, least=10
    ),
    make_ratio_rule(
        "capitals", "n_upper_words", "n_words", good=0.1, bad=0.5, least=10
    ),
    make_ratio_rule("top_word", "n_top_word", "n_words", good=0.12, bad=0.25, least=30),
    make_ratio_rule(
        "stutter", "n_stutter_words", "n_words", good=0.05, bad=0.3, least=10
    ),
    make_ratio_rule(
        "repeated_windows", "n_repeat_words", "n_words", good=0.05, bad=0.3, least=10
    ),
    make_ratio_rule(
        "repeated_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.4, least=4
    ),
    make_ratio_rule(
        "line_endings", "n_closed_lines", "n_lines", good=0.9, bad=0.3, least=1
    ),
)


def fails_base_rules(metrics: Column) -> Column:
    """Flag texts with under 10 words, or over 20% of their words in repeated windows. Votes cannot override this."""
    return (metrics["n_words"] < 10) | (
        100 * metrics["n_repeat_words"] > 20 * metrics["n_words"]
    )


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the class prior and each rule's accuracy on good and bad texts, excluding abstentions."""

    rules: Sequence[Rule]
    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, metrics: Column, rules: Sequence[Rule] = RULES
    ) -> LabelModel:
        """Fit the model to the votes on all rows of `df`, where `metrics` is the struct column of text metrics."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"between 1 and {MAX_RULES} rules can vote")
        votes = array(*(rule.vote(col("measures")) for rule in rules)).alias("votes")
        pattern_counts = sorted(
            df.select(metrics.alias("measures")).groupBy(votes).count().collect()
        )
        vote_matrix = np.array([pattern for pattern, _ in pattern_counts]).reshape(
            -1, len(rules)
        )
        return cls.from_patterns(
            rules, vote_matrix, np.array([count for _, count in pattern_counts], float)
        )

    @classmethod
    def from_patterns(
        cls,
        rules: Sequence[Rule],
        votes: np.ndarray,
        counts: np.ndarray,
        max_steps: int = 100_000,
    ) -> LabelModel:
        """Fit the model by expectation-maximisation over vote patterns and their text counts.

        Assumes that most texts are good and that no rule is worse than chance. This prevents label
        switching and means that a text without a bad vote is never rejected.
        """
        good_votes = (votes == GOOD).astype(float)
        bad_votes = (votes == BAD).astype(float)
        voted = good_votes + bad_votes

        def estimate_rate(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            smoothed = (numerator + PRIOR_BELIEF * PRIOR_TEXTS) / (
                denominator + PRIOR_TEXTS
            )
            return np.clip(smoothed, 1 - MAX_ACCURACY, MAX_ACCURACY)

        p_good = 0.5 ** bad_votes.sum(axis=1)
        for _ in range(max_steps):
            n_good = counts * p_good
            n_bad = counts * (1 - p_good)
            sensitivity = estimate_rate(n_good @ good_votes, n_good @ voted)
            specificity = np.maximum(
                estimate_rate(n_bad @ bad_votes, n_bad @ voted), 1 - sensitivity
            )
            model = cls(
                rules,
                max(float(estimate_rate(n_good.sum(), counts.sum())), 0.51),
                sensitivity,
                specificity,
            )
            prior, good_weights, bad_weights = model.log_odds()
            prev_p_good = p_good
            p_good = 1 / (
                1 + np.exp(-prior - good_votes @ good_weights - bad_votes @ bad_weights)
            )
            if np.abs(p_good - prev_p_good).max(initial=0) < 1e-8:
                return model
        raise ConvergenceError(
            f"the rules' accuracies did not settle in {max_steps} steps"
        )

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good text and the log-likelihood ratios of each rule's good and bad votes."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.right_on_good / (1 - self.right_on_bad)),
            np.log((1 - self.right_on_good) / self.right_on_bad),
        )

    def quality(self, metrics: Column) -> Column:
        """Return the posterior probability that a text with these metrics is good."""
        prior, good_weights, bad_weights = self.log_odds()
        logit = lit(prior)
        for rule, good_weight, bad_weight in zip(
            self.rules, good_weights.tolist(), bad_weights.tolist()
        ):
            logit += array(lit(bad_weight), lit(0.0), lit(good_weight))[
                rule.vote(metrics) - BAD
            ]
        return 1 / (1 + exp(-logit))

    def keeps(self, metrics: Column, min_quality: float) -> Column:
        """Return whether a text passes the base rules and scores at least `min_quality`."""
        return ~fails_base_rules(metrics) & (self.quality(metrics) >= min_quality)


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return one row per document with `doc_id`, its metrics, `base_failed`, `kept` and the posterior `quality`.

    The texts are scanned once. Null or empty text has no words and fails the base rules. Duplicate rows are
    all counted in the fit and returned. `min_quality` is inclusive, and other input columns are not read.
    """
    prepare_workers(docs.sparkSession)
    metrics_df = store(
        with_struct_fields(
            docs.select("doc_id", "text"), text_measures(col("text"))
        ).drop("text")
    )
    metrics = struct(*MEASURES)
    model = LabelModel.fit(metrics_df, metrics, rules)
    return metrics_df.withColumns(
        {
            "base_failed": fails_base_rules(metrics),
            "kept": model.keeps(metrics, min_quality),
            "quality": model.quality(metrics),
        }
    )


def filter_quality_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with all their original columns.

    Metrics are computed twice, once to fit and once to filter, to avoid shuffling the texts.
    """
    prepare_workers(docs.sparkSession)
    metrics_col = unique_column_name(docs, "measures")
    metrics_df = docs.withColumn(metrics_col, text_measures(col("text")))
    model = LabelModel.fit(metrics_df, col(metrics_col), rules)
    return metrics_df.filter(model.keeps(col(metrics_col), min_quality)).drop(
        metrics_col
    )

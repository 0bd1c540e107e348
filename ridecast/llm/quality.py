"""Text quality classifier based on a sparse rule ensemble (Friedman and Popescu, 2008).

Shallow trees are fitted on the statistics of labelled texts. Each path from a root is a rule, such
as ``capital_share > 0.4 AND words > 3``. L1-regularized logistic regression selects a few rules,
which are compiled into one column expression. Scoring is a single pass without a shuffle.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.columns import uniform_draw, unique_column_name
from ridecast.llm.rule_fitting import holds, fit_lasso_logistic, fit_tree_paths
from ridecast.llm.text_statistics import STATISTICS, text_statistics

ACCEPTANCE_THRESHOLD = 0.7
# Default score without labels. It exceeds the threshold so nothing is rejected without evidence.
PRIOR_SCORE = 0.9


@dataclass(frozen=True)
class RuleSettings:
    """Training settings. ``sample_rows`` caps the hash-based sample of labelled documents."""

    sample_rows: int = 50_000
    trees: int = 30
    depth: int = 3
    lasso: float = 1e-4
    seed: int = 0


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def describe(self) -> list[tuple[str, float]]:
        """Return each rule's SQL condition and weight, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [(_rule_to_sql(rule), weight) for rule, weight in ranked]

    def probability(self, stats_col: str) -> Column:
        """Compile the rules into a probability expression over a ``text_statistics`` column."""
        terms = (
            F.when(F.expr(_rule_to_sql(rule, f"{stats_col}.")), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def score(
        self, docs: DataFrame, threshold: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

        The score depends only on ``text``. Null text is treated as empty.
        """
        scored = self._with_score(docs, "score")
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_accepted(
        self, docs: DataFrame, threshold: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Return the rows scoring at least ``threshold``, preserving the input schema."""
        col_name = unique_column_name(docs, "score")
        return (
            self._with_score(docs, col_name)
            .filter(F.col(col_name) >= threshold)
            .drop(col_name)
        )

    def _with_score(self, docs: DataFrame, col_name: str) -> DataFrame:
        with_stats = docs.withColumn(col_name, text_statistics("text"))
        return with_stats.withColumn(col_name, self.probability(col_name))


def fit_rule_ensemble(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> RuleEnsemble:
    """Fit a rule ensemble to predict ``labels.quality`` (0 or 1) from texts joined on ``doc_id``.

    Null ids, non-binary labels and unmatched labels are ignored, and duplicate rows count once.
    Unless both classes are present, the model has no rules and scores every text with the smoothed
    positive rate, which equals ``PRIOR_SCORE`` when there are no labels.
    """
    sample = _collect_labelled_sample(docs, labels, settings)
    targets, features = sample[:, 0], sample[:, 1:]
    if len(set(targets)) < 2:
        positive_rate = (targets.sum() + PRIOR_SCORE) / (len(targets) + 1)
        return RuleEnsemble(math.log(positive_rate / (1 - positive_rate)), {})

    paths = fit_tree_paths(
        features, targets, settings.trees, settings.depth, settings.seed
    )
    matches = (
        np.array([holds(path, features) for path in paths], bool)
        .reshape(-1, len(features))
        .T
    )
    intercept, *weights = fit_lasso_logistic(matches, targets, settings.lasso).tolist()
    rules = (
        tuple(Condition(STATISTICS[idx], *bound) for idx, *bound in path)
        for path in paths
    )
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings
) -> np.ndarray:
    """Collect labels and features for up to ``sample_rows`` rows, independent of partitioning."""
    valid = labels.filter(F.col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    pairs = valid.select(
        "doc_id", F.col("quality").cast("double").alias("label")
    ).distinct()
    randomized = pairs.orderBy(
        uniform_draw("quality", settings.seed), "doc_id", "label"
    )
    texts = docs.select("doc_id", "text")
    labelled = texts.join(F.broadcast(randomized.limit(settings.sample_rows)), "doc_id")
    features = labelled.select(
        "doc_id", "label", text_statistics("text").alias("measures")
    )
    # Reapply the limit, since the join can fan out when several texts share an id.
    sample = features.distinct().orderBy(*features.columns).limit(settings.sample_rows)
    return np.column_stack(sample.select("label", "measures.*").toArrow().columns)


def _rule_to_sql(rule: Rule, prefix: str = "") -> str:
    return " AND ".join(
        f"{prefix}{statistic} {'>' if above else '<='} {threshold!r}D"
        for statistic, above, threshold in rule
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow."""
    if len(terms) <= 2:
        return reduce(operator.add, terms)
    middle = len(terms) // 2
    return _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])

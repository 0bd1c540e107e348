"""The production model: two borough label lists, a feature order and a table of tree nodes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.functions.inputs import (
    Labels,
    encode_input,
    encode_inputs,
    has_all_inputs,
    has_no_inputs,
)
from ridecast.models.trees import prune_to_depth, collect_low_cardinality_thresholds
from ridecast.models.walker import (
    Walker,
    TraversalLimits,
    explode_by_tree,
    choose_walker,
)

UNREADABLE = "unreadable"
INCOMPLETE = "incomplete"
UNKNOWN_BOROUGH = "unknown_borough"
SCORED = "scored"


@dataclass(frozen=True, eq=False)
class Forest:
    """A regression forest over the nine features. ``model_id`` is set once it has been saved."""

    labels: Labels
    input_order: Sequence[str]
    nodes: DataFrame
    model_id: int | None = None
    limits: TraversalLimits = TraversalLimits()

    def knows(self, borough_col: str) -> Column:
        """Check whether the borough exactly matches one of the model's labels for that column."""
        return F.col(borough_col).isin(*self.labels[borough_col])

    def can_score(self) -> Column:
        """Check that no feature is null or NaN and both boroughs are known. Never null."""
        return self._can_score

    def status(self) -> Column:
        """Return ``scored``, or the first reason the row cannot be scored."""
        return (
            F.when(self.can_score(), SCORED)
            .when(has_no_inputs(), UNREADABLE)
            .when(~has_all_inputs(), INCOMPLETE)
            .otherwise(UNKNOWN_BOROUGH)
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column. Unknown boroughs and missing values take the right branch."""
        return self.predict_variants(df, {output_col: {}})

    def predict_variants(
        self, df: DataFrame, variants: Mapping[str, Mapping[str, Column]]
    ) -> DataFrame:
        """Add one prediction column per named variant, applying its feature overrides."""
        variant_inputs = {
            name: self._ride(**overrides) for name, overrides in variants.items()
        }
        return self.walker.walk(df, variant_inputs, "prediction")

    def predict_or_null(
        self, df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add a prediction column that is null for unscorable rows."""
        return self.predict(df, output_col).withColumn(
            output_col, F.when(self.can_score(), F.col(output_col))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Return the scorable rows with ``prediction`` and ``model_id`` columns added."""
        scored = self.predict(df.filter(self.can_score()))
        return scored.withColumn("model_id", F.lit(self.model_id).cast("bigint"))

    def unscorable(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``score`` filters out, with the reason in ``status``."""
        return df.filter(~self.can_score()).withColumn("status", self.status())

    def with_credits(self, df: DataFrame) -> DataFrame:
        """Add ``credits``: each feature's contribution in minutes, in model input order."""
        return self.walker.walk(df, {"credits": self._ride()}, "credits")

    def reached_leaves(self, df: DataFrame) -> DataFrame:
        """Explode each row into one per tree, with its leaf's ``tree_id`` and ``position``."""
        leaves_df = self.walker.walk(df, {"leaves": self._ride()}, "leaves")
        return leaves_df.select(
            *df.columns, explode_by_tree(self.walker.tree_ids, "leaves", "position")
        )

    def thresholds(self, max_thresholds: int) -> dict[str, list[float]]:
        """Return sorted split thresholds for numeric features with at most ``max_thresholds``."""
        by_feature = collect_low_cardinality_thresholds(
            self.nodes, self.input_order, max_thresholds
        )
        return {
            name: values
            for name, values in by_feature.items()
            if name not in self.labels
        }

    def pruned(self, max_depth: int) -> "Forest":
        """Return a copy pruned to ``max_depth``, equivalent to training with that depth limit."""
        return replace(self, nodes=prune_to_depth(self.nodes, max_depth))

    def prepared(self) -> "Forest":
        """Load the trees eagerly instead of on first use, and return this forest."""
        _ = self.walker
        return self

    @cached_property
    def walker(self) -> Walker:
        """The tree walker used for scoring, built once per forest."""
        counts = {name: len(labels) for name, labels in self.labels.items()}
        label_counts = {name: counts.get(name) for name in self.input_order}
        return choose_walker(self.nodes, label_counts, self.limits)

    def _ride(self, **overrides: Column) -> list[Column]:
        encoded = {
            name: encode_input(name, col, self.labels)
            for name, col in overrides.items()
        }
        return list((self._inputs | encoded).values())

    @cached_property
    def _can_score(self) -> Column:
        return has_all_inputs() & self.knows("puborough") & self.knows("doborough")

    @cached_property
    def _inputs(self) -> dict[str, Column]:
        return encode_inputs(self.labels, self.input_order)

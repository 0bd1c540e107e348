"""Resample a corpus to target proportions using iterative proportional fitting (raking).

Documents are aggregated into cells, one per combination of dimensions such as source, language and
topic. Each cell's sampling rate is scaled to each dimension's targets in turn until convergence
(Deming and Stephan, 1940). Documents are then sampled at their cell's rate. Only cell aggregates
are shuffled, provided the rates table is small enough to broadcast.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.columns import uniform_draw, unique_column_name
from ridecast.operators.joins import lookup_join
from ridecast.sources.workspace import materialize, materialize_result

# Cap rates so that an infeasible target cannot make them overflow.
_MAX_RATE = 1e12


@dataclass(frozen=True)
class TemperatureTarget:
    """Weight each value by ``tokens ** exponent``: 1 keeps the proportions, 0 makes them uniform."""

    exponent: float


# Explicit weights need not sum to one. Values missing from the mapping are not sampled.
Target = TemperatureTarget | Mapping[str | None, float]


@dataclass(frozen=True)
class MixSettings:
    """Settings for sampling ``fraction`` of all tokens, with at most ``max_copies`` per document.

    Raking stops when every value's relative error is within ``tolerance``, or after ``max_sweeps``.
    Up to ``local_cells`` cells are raked in driver memory; larger tables use Spark jobs, with the
    same algorithm and the same result.
    """

    fraction: float = 0.5
    max_copies: int = 1
    tolerance: float = 1e-3
    max_sweeps: int = 100
    local_cells: int = 1_000_000
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling rates. ``error`` is the maximum relative error in the last sweep."""

    dimensions: tuple[str, ...]
    rates: DataFrame
    error: float
    seed: int

    def draw(self, docs: DataFrame) -> DataFrame:
        """Add ``rate`` (expected number of copies) and ``copies`` (sampled number) to each row.

        The random draw is keyed on ``doc_id``, so rows with the same id, including null, share it.
        Cells not seen during calibration get a rate of 0.
        """
        return self._with_draw(docs, "rate", "copies")

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each row once per sampled copy, leaving the columns unchanged."""
        rate_col = unique_column_name(docs, "rate")
        copies_col = unique_column_name(docs, "copies")
        exploded = F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
        return (
            self._with_draw(docs, rate_col, copies_col)
            .withColumn(copies_col, exploded)
            .drop(rate_col, copies_col)
        )

    def _with_draw(self, docs: DataFrame, rate_col: str, copies_col: str) -> DataFrame:
        payload = docs.drop(rate_col, copies_col)
        keyed = docs.select(
            F.struct(payload["*"]).alias("doc"),
            _cell_key(self.dimensions).alias("cell"),
        )
        with_rates = lookup_join(
            keyed, self.rates, "cell", spread_by="doc.doc_id", how="left"
        )
        rate = F.col(rate_col)
        copies = F.floor(rate) + (uniform_draw("mixing", self.seed) < rate % 1).cast(
            "int"
        )
        return with_rates.select(
            "doc.*", F.coalesce("rate", F.lit(0.0)).alias(rate_col)
        ).withColumn(copies_col, copies.cast("int"))


def calibrate_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens: str = "n_tokens",
    settings: MixSettings = MixSettings(),
) -> Mixture:
    """Fit sampling rates by raking token counts to ``targets``, which is keyed by column name.

    Null is treated as a regular dimension value. Null or negative token counts are treated as 0,
    and duplicate rows are all counted. A value with too few tokens for its target is used in full,
    and the shortfall is redistributed proportionally. If targets conflict, the last dimension is
    matched most closely and ``error`` reports the deviation of the others. Empty input produces no
    rates.
    """
    n_tokens = F.greatest(F.col(tokens), F.lit(0)).cast("double")
    cell_totals = docs.groupBy(_cell_key(tuple(targets)).alias("cell")).agg(
        F.sum(n_tokens).alias("tokens")
    )
    error = 0.0

    def compute_rates() -> DataFrame:
        nonlocal error
        cells = materialize(cell_totals)
        margins = _compute_target_marginals(cells, list(targets.values()), settings)
        rake = (
            _rake_in_memory
            if cells.count() <= settings.local_cells
            else _rake_with_spark
        )
        rates, error = rake(cells, margins, settings)
        return rates.select(
            "cell", F.least("rate", F.lit(settings.max_copies)).alias("rate")
        )

    rates = materialize_result(docs.sparkSession, compute_rates)
    return Mixture(tuple(targets), rates, error, settings.seed)


def _value_key(value: Column) -> Column:
    """Hash a dimension value so that cell keys have a fixed size."""
    return F.xxhash64(value.cast("string"), value.isNull())


def _cell_key(dimensions: tuple[str, ...]) -> Column:
    return F.array(*(_value_key(F.col(name)) for name in dimensions))


def _target_weight(target: Target) -> Column:
    if isinstance(target, TemperatureTarget):
        return F.when(F.col("tokens") > 0, F.pow("tokens", target.exponent)).otherwise(
            0.0
        )
    keys = F.array(*(_value_key(F.lit(value)) for value in target))
    weights = F.map_from_arrays(
        keys, F.lit([float(weight) for weight in target.values()])
    )
    return F.coalesce(weights[F.col("value")], F.lit(0.0))


def _compute_target_marginals(
    cells: DataFrame, targets: list[Target], settings: MixSettings
) -> list[DataFrame]:
    """Return each dimension's target tokens (``wanted``) by ``value``; all sum to the same budget."""
    capacity = F.when(
        F.col("weight") > 0, F.col("tokens") * settings.max_copies
    ).otherwise(0.0)
    dimension_totals = [
        cells.groupBy(F.col("cell")[dim_idx].alias("value"))
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("weight", _target_weight(target))
        .withColumn("supply", capacity)
        for dim_idx, target in enumerate(targets)
    ]
    feasible_budget = F.least(F.sum("tokens") * settings.fraction, F.sum("supply"))
    budget = min(
        totals.agg(feasible_budget).first()[0] or 0.0 for totals in dimension_totals
    )
    return [_allocate_token_budget(totals, budget) for totals in dimension_totals]


def _allocate_token_budget(totals: DataFrame, budget: float) -> DataFrame:
    """Allocate the budget by weight, capping each value at its ``supply`` (water-filling)."""
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("supply") <= tokens_per_weight * F.col("weight")
        n_capped, capped_tokens, uncapped_weight = totals.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("supply")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target_tokens = F.least("supply", tokens_per_weight * F.col("weight"))
            return totals.select("value", target_tokens.alias("wanted"))
        tokens_per_weight = max(
            tokens_per_weight, (budget - capped_tokens) / uncapped_weight
        )
        prev_n_capped = n_capped


def _rake_in_memory(
    cells: DataFrame, margins: list[DataFrame], settings: MixSettings
) -> tuple[DataFrame, float]:
    table = cells.toArrow().combine_chunks()
    keys = table["cell"].combine_chunks().flatten().to_numpy().reshape(-1, len(margins))
    tokens = table["tokens"].to_numpy()
    constraints = []
    for dim_idx, margin in enumerate(margins):
        margin_table = margin.toArrow().sort_by("value")
        value_idx = np.searchsorted(margin_table["value"].to_numpy(), keys[:, dim_idx])
        constraints.append((value_idx, margin_table["wanted"].to_numpy()))

    rates = np.full(len(tokens), float(settings.fraction))
    for _ in range(settings.max_sweeps):
        error = 0.0
        for value_idx, target in constraints:
            expected_tokens = tokens * np.minimum(rates, settings.max_copies)
            fitted = np.bincount(value_idx, expected_tokens, minlength=len(target))
            factors = np.divide(
                target, fitted, out=np.zeros(len(target)), where=fitted > 0
            )
            error = np.abs(fitted[target > 0] / target[target > 0] - 1).max(
                initial=error
            )
            rates = np.minimum(rates * factors[value_idx], _MAX_RATE)
        if error <= settings.tolerance:
            break
    rates_table = pa.table({"cell": table["cell"], "rate": rates})
    return cells.sparkSession.createDataFrame(rates_table), float(error)


def _rake_with_spark(
    cells: DataFrame, margins: list[DataFrame], settings: MixSettings
) -> tuple[DataFrame, float]:
    cells = cells.withColumn("rate", F.lit(float(settings.fraction)))
    expected_tokens = F.col("tokens") * F.least("rate", F.lit(settings.max_copies))
    factor = F.coalesce(F.try_divide("wanted", "reached"), F.lit(0.0))
    updated_rate = F.least(F.col("rate") * factor, F.lit(_MAX_RATE)).alias("rate")
    for _ in range(settings.max_sweeps):
        error = 0.0
        for dim_idx, margin in enumerate(margins):
            keyed = cells.withColumn("value", F.col("cell")[dim_idx])
            fitted = keyed.groupBy("value").agg(F.sum(expected_tokens).alias("reached"))
            totals = materialize(fitted.join(margin, "value"))
            dim_error = totals.agg(
                F.max(F.abs(F.try_divide("reached", "wanted") - 1))
            ).first()[0]
            error = max(error, dim_error or 0.0)
            with_totals = lookup_join(keyed, totals, "value", spread_by="cell")
            cells = materialize(with_totals.select("cell", "tokens", updated_rate))
        if error <= settings.tolerance:
            break
    return cells, error

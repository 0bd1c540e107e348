"""Discretization of the feature space into grid cells using a forest's split thresholds."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridecast.functions.bins import bin_number, bin_of_integer
from ridecast.schemas import REQUEST_INPUTS


@dataclass(frozen=True)
class Grid:
    """Ascending bin edges for each encoded feature. A cell combines one bin per feature.

    Rides in the same cell follow the same path in every tree. Cell IDs are a mixed-radix encoding
    of the bin indices, so their cardinality is bounded by the bins regardless of the ride count.
    """

    cuts: Mapping[str, Sequence[float]]

    def __post_init__(self):
        if math.prod(self.bin_counts) >= 2**63:
            raise ValueError(
                "the inputs have too many combinations of bins; lower max_bins"
            )

    @property
    def bin_counts(self) -> list[int]:
        """The number of bins per feature."""
        return [len(edges) + 1 for edges in self.cuts.values()]

    def cell(self) -> Column:
        """Compute the cell ID from a ride's encoded feature columns."""
        terms = []
        for (name, edges), stride in zip(self.cuts.items(), self._steps):
            bin_fn = bin_number if REQUEST_INPUTS[name] == "double" else bin_of_integer
            terms.append(bin_fn(name, edges).cast("bigint") * stride)
        return sum(terms)

    def bin(self, cell_id: Column, feature_idx: Column) -> Column:
        """Extract a feature's bin index from a cell ID."""
        stride, num_bins = (
            F.lit(values)[feature_idx] for values in (self._steps, self.bin_counts)
        )
        return (F.call_function("div", cell_id, stride.cast("bigint")) % num_bins).cast(
            "int"
        )

    @property
    def _steps(self) -> list[int]:
        return [math.prod(self.bin_counts[i + 1 :]) for i in range(len(self.cuts))]

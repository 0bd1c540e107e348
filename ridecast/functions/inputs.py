"""Validation and encoding of model inputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridecast.schemas import MODEL_INPUTS, REQUEST_INPUTS

Labels = Mapping[str, Sequence[str]]


def _is_missing_sql(name: str) -> str:
    nan_check = f" OR isnan({name})" if REQUEST_INPUTS[name] == "double" else ""
    return f"({name} IS NULL{nan_check})"


def is_missing(name: str) -> Column:
    """Return whether the named input is null or NaN."""
    return F.expr(_is_missing_sql(name))


def has_all_inputs() -> Column:
    """Return whether all nine inputs are present (neither null nor NaN)."""
    return F.expr(" AND ".join(f"NOT {_is_missing_sql(name)}" for name in MODEL_INPUTS))


def has_no_inputs() -> Column:
    """Return whether all nine inputs are null, as happens when a message fails to decode."""
    return F.expr(" AND ".join(f"{name} IS NULL" for name in MODEL_INPUTS))


def is_finite(value: Column) -> Column:
    """Return whether a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def label_index(borough: Column, labels: Sequence[str]) -> Column:
    """Return the borough's zero-based index in ``labels``, or ``len(labels)`` if null or unseen."""
    position = F.array_position(F.lit(list(labels)).cast("array<string>"), borough)
    return F.pmod(F.coalesce(position, F.lit(0)) - 1, len(labels) + 1).cast("int")


def encode_input(name: str, value: Column, labels: Labels) -> Column:
    """Encode a model input as a double, using the label index for categorical inputs."""
    return (label_index(value, labels[name]) if name in labels else value).cast(
        "double"
    )


def encode_inputs(
    labels: Labels, order: Sequence[str] = MODEL_INPUTS
) -> dict[str, Column]:
    """Return the nine encoded input columns, keyed by name in the given order."""
    return {name: encode_input(name, F.col(name), labels) for name in order}

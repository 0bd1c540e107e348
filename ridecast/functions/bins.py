"""Column expressions for binning numeric values."""

import math
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_INLINE_VALUES = 1000


def bin_number(name: str, cuts: Sequence[float]) -> Column:
    """Return the bin index of column ``name`` by binary search over ascending ``cuts``.

    The index is the number of cut points below the value, or ``len(cuts)`` for null and NaN.
    """

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        left_sql = build_search_sql(low, mid)
        right_sql = build_search_sql(mid + 1, high)
        return (
            f"IF({name} <= {_double_literal_sql(cuts[mid])}, {left_sql}, {right_sql})"
        )

    return F.expr(build_search_sql(0, len(cuts)))


def bin_of_integer(name: str, cuts: Sequence[float]) -> Column:
    """Return the bin index of an integer column, using an array lookup if the cuts are near zero.

    Binary search on all nine inputs would generate a method too large for the JVM to compile.
    """
    if not cuts or max(-cuts[0], cuts[-1]) > _MAX_INLINE_VALUES:
        return bin_number(name, cuts)
    low = math.floor(cuts[0])
    high = math.floor(cuts[-1]) + 1
    bins_sql = ", ".join(
        str(bisect_left(cuts, number)) for number in range(low, high + 1)
    )
    return F.expr(
        f"array({bins_sql})[int(greatest(least({name}, {high}), {low})) - ({low})]"
    )


def number_list(numbers: Sequence[float]) -> Column:
    """Return ``numbers`` as an ``array<double>`` literal, even when empty."""
    return F.expr(
        f"CAST(array({', '.join(map(_double_literal_sql, numbers))}) AS array<double>)"
    )


def _double_literal_sql(number: float) -> str:
    return f"double('{number}')"

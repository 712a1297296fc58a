"""Exact quantiles from value counts. Spark's built-in ``percentile`` holds all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specyard.operators.ordered import OrderedGroups, running, total
from specyard.storage.scratch import materialize_with_count


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the ``rank`` and ``group_size`` columns required by :func:`percentile` and :func:`median`.

    ``histogram`` must have one row per group and value. ``rank`` is the group's cumulative count up to and including
    the current value.
    """
    histogram, row_count = materialize_with_count(histogram)
    groups = OrderedGroups(histogram, keys, [value_col], row_count)
    return groups.annotate(
        histogram, rank=running(count_col), group_size=total(count_col)
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile: the smallest value with at least ``percent`` % of the group at or below it."""
    return F.min(
        F.when(F.expr(f"rank * 100 >= group_size * {percent}"), F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Return the group's median, averaging the two middle values if the count is even."""
    upper_median = F.min(F.when(F.expr("rank * 2 > group_size"), F.col(value_col)))
    return (percentile(value_col, 50) + upper_median) / 2

"""Helpers that prevent Spark from evaluating an expensive expression, such as a parse, more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream operators reuse its result. Use at most once per ``select``.

    Spark inlines a regular column's expression into every pushed-down filter and into aggregations that it cannot
    compile. Generator output is never inlined.
    """
    return F.explode(F.array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` as one expression that evaluates ``value`` once, however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)

"""Predicates that split a JDBC read into range partitions of similar row counts, one per connection.

Each range can use an index or sort key on the partition column, so the table is scanned only once in total. Only
skewed values too frequent for one connection are split further, using a salt derived from the other columns.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

_SPANS_PER_QUERY = 256
# Consecutive Fibonacci numbers, so any contiguous range of salt values is spread evenly across the slots.
_STRIDE, _SLOTS = 34, 55


class _PartitionBound(NamedTuple):
    """A candidate partition boundary at ``value`` and salt ``slot``, with the estimated row count up to the next."""

    value: int
    slot: int
    rows: float


def build_partition_predicates(
    run_query: Callable[[str], list[tuple]],
    table: str,
    column: str,
    salt_expr: str,
    max_partitions: int,
) -> list[str]:
    """Return up to ``max_partitions`` predicates such that every row, even one inserted later, matches exactly one.

    ``column`` is an integer column, and ``salt_expr`` is an integer expression that is never null or negative.
    ``run_query`` executes a query in the database; each query returns at most a few hundred rows.
    """
    stats_select = "SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(k) AS n"
    ((min_value, max_value, total_rows),) = run_query(
        f"{stats_select} FROM (SELECT {column} AS k FROM {table}) t"
    )
    if not total_rows:
        return ["1 = 1"]
    rows_per_partition = total_rows / max_partitions

    def iter_candidate_bounds(lower: int, upper: int) -> Iterator[_PartitionBound]:
        span_expr = (
            f"{column} - MOD({column}, {(upper - lower) // _SPANS_PER_QUERY + 1})"
        )
        subquery = f"SELECT {column} AS k, {span_expr} AS span FROM {table} WHERE {column} BETWEEN {lower} AND {upper}"
        for span_min, span_max, row_count in sorted(
            run_query(f"{stats_select} FROM ({subquery}) t GROUP BY span")
        ):
            if row_count <= rows_per_partition / 2:
                yield _PartitionBound(span_min, 0, row_count)
            elif span_min < span_max:
                yield from iter_candidate_bounds(span_min, span_max)
            else:
                yield from (
                    _PartitionBound(span_min, slot, row_count / _SLOTS)
                    for slot in range(_SLOTS)
                )

    lower_bounds, cumulative_rows = {}, 0.0
    for candidate in iter_candidate_bounds(min_value, max_value):
        lower_bounds.setdefault(
            min(
                int((cumulative_rows + candidate.rows / 2) / rows_per_partition),
                max_partitions - 1,
            ),
            candidate,
        )
        cumulative_rows += candidate.rows
    bounds = list(lower_bounds.values())[1:]
    if not bounds:
        return ["1 = 1"]

    def build_predicate(bound: _PartitionBound, operator: str) -> str:
        if bound.slot == 0:
            return f"{column} {operator} {bound.value}"
        slot_predicate = f"MOD({_STRIDE} * MOD({salt_expr}, {_SLOTS}), {_SLOTS}) {operator} {bound.slot}"
        return f"{column} {operator[0]}= {bound.value} AND ({column} <> {bound.value} OR {slot_predicate})"

    inner_predicates = (
        f"{build_predicate(start, '>=')} AND {build_predicate(end, '<')}"
        for start, end in pairwise(bounds)
    )
    return [
        f"{column} IS NULL OR {build_predicate(bounds[0], '<')}",
        *inner_predicates,
        build_predicate(bounds[-1], ">="),
    ]

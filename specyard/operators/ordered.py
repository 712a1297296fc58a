"""Skew-tolerant window functions for groups of any size.

A standard window processes each group in a single task. This module samples the input to detect oversized groups and
range-partitions them into blocks. The window runs per block, and values that cross a block boundary (the previous
row, a subtotal) come from a summary with one row per block. If no group is oversized, a standard window is used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import add

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from specyard.functions.evaluation import bind
from specyard.functions.text import ColumnOrName, quoted
from specyard.session import shuffle_partitions

MIN_BLOCK_ROWS = 10_000

# These two settings bound the collected sample and the broadcast block summary, regardless of input size.
MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 16

_EXACT_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into steps for block-wise evaluation."""

    in_block: Callable[[WindowSpec], Column]
    """Compute the partial result within one block."""
    summary: Callable[[Column], Column]
    """Aggregate a block into the summary that other blocks need, given the sort key."""
    carry: Callable[[str, WindowSpec], Column]
    """Compute the value carried into a block from its group's block summaries."""
    combine: Callable[[Column, Column], Column]
    """Combine the partial result with the carry, which may be null, into the final value."""


def lag_struct(*columns: ColumnOrName) -> WindowFunction:
    """Return a struct of ``columns`` from the previous row, or null for a group's first row."""
    value = F.struct(*columns)
    return WindowFunction(
        in_block=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def lead_struct(*columns: ColumnOrName) -> WindowFunction:
    """Return a struct of ``columns`` from the next row, or null for a group's last row."""
    value = F.struct(*columns)
    return WindowFunction(
        in_block=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def running(
    value: ColumnOrName,
    aggregate: Callable[[ColumnOrName], Column] = F.sum,
    merge: Callable[[Column, Column], Column] = add,
) -> WindowFunction:
    """Return the running aggregate of ``value`` up to and including the current row.

    ``value`` must never be null. ``merge`` combines two partial aggregates.
    """
    return WindowFunction(
        in_block=lambda window: aggregate(value).over(window.rowsBetween(_START, 0)),
        summary=lambda sort_key: aggregate(value),
        carry=lambda summary, window: F.when(
            F.row_number().over(window) > 1,
            aggregate(summary).over(window.rowsBetween(_START, -1)),
        ),
        combine=lambda partial, carry: F.coalesce(merge(partial, carry), partial),
    )


def position() -> WindowFunction:
    """Return the one-based row number within the group as a bigint."""
    return running(F.lit(1))


def total(value: ColumnOrName) -> WindowFunction:
    """Return the sum of ``value`` over the entire group."""
    return WindowFunction(
        in_block=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_START, _END)
        ),
        combine=lambda partial, carry: F.coalesce(carry, partial),
    )


class OrderedGroups:
    """Evaluate window functions over ``df``, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within each group. With no keys, the whole DataFrame is one group. The constructor
    scans the key and sort columns to count the rows (unless ``row_count`` is given) and to sample them, so
    materialize expensive input first.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        # Boundaries identify groups by hash. Collisions are harmless: those groups just share the same boundaries.
        self._group = F.xxhash64(F.struct(*keys))
        self._place = F.struct(self._group.alias("_group"), *order_by)
        boundaries = self._choose_cuts(
            df, df.count() if row_count is None else row_count
        )
        self._in_cut_group = self._group.isin(
            {boundary.group for boundary in boundaries}
        )
        self._block = (
            F.when(self._in_cut_group, self._cuts_before(df, boundaries))
            if boundaries
            else None
        )

    def annotate(self, df: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add one column per window function. ``df`` may be any subset of the original rows, with any columns."""
        if self._block is None:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {name: fn.in_block(window) for name, fn in functions.items()}
            )

        with_blocks = df.withColumn("_block", self._block)
        window = Window.partitionBy(*self._keys, "_block").orderBy(*self._order)
        join_condition = [
            F.col(column).eqNullSafe(F.col(f"_carry_{column}"))
            for column in (*self._keys, "_block")
        ]
        combined = (
            fn.combine(F.col(name), F.col(f"_carry_{name}")).alias(name)
            for name, fn in functions.items()
        )
        return (
            with_blocks.withColumns(
                {name: fn.in_block(window) for name, fn in functions.items()}
            )
            .join(
                F.broadcast(self._carries(with_blocks, functions)),
                join_condition,
                "left",
            )
            .select(*map(quoted, df.columns), *combined)
        )

    def _choose_cuts(self, df: DataFrame, row_count: int) -> list[Row]:
        """Sample the blocks' inclusive upper boundaries, in ascending order, as ``place`` (JSON) and ``group``."""
        # Blocks are hash-partitioned, which is only balanced when there are many more blocks than partitions.
        num_blocks = min(
            16 * shuffle_partitions(df.sparkSession),
            row_count // MIN_BLOCK_ROWS,
            MAX_BLOCKS,
        )
        if self._keys and num_blocks < 2:
            return []
        sample_size = max(num_blocks, 4) * SAMPLES_PER_BLOCK
        stride = max(1, ceil(row_count / sample_size))
        sample = (
            df.select(self._place.alias("place"))
            .filter(f"pmod(xxhash64(place), {stride}) = 0")
            .orderBy("place")
            .limit(2 * sample_size)
            .select(
                F.to_json("place", _EXACT_TIMESTAMP_OPTIONS).alias("place"),
                F.expr("place._group AS group"),
            )
            .collect()
        )
        return [
            row
            for _, group in groupby(sample, key=lambda row: row.group)
            for row in list(group)[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]
        ]

    def _cuts_before(self, df: DataFrame, boundaries: list[Row]) -> Column:
        """Count the block boundaries preceding each row using binary search."""
        sort_key_type = df.select(self._place).schema[0].dataType
        boundaries_json = F.lit(
            f"[{','.join(boundary.place for boundary in boundaries)}]"
        )
        boundary_keys = F.from_json(
            boundaries_json, ArrayType(sort_key_type), _EXACT_TIMESTAMP_OPTIONS
        )
        steps = F.lit([2**bit for bit in reversed(range(len(boundaries).bit_length()))])

        def binary_search(sort_key: Column) -> Column:
            def advance(offset: Column, step: Column) -> Column:
                return F.when(
                    F.get(boundary_keys, offset + step - 1) < sort_key, offset + step
                ).otherwise(offset)

            return F.aggregate(steps, F.lit(0), advance)

        return bind(self._place, binary_search)

    def _carries(
        self, with_blocks: DataFrame, functions: dict[str, WindowFunction]
    ) -> DataFrame:
        """Compute carry values for the split groups: one row per block, at most two rows per boundary."""
        sort_key = F.struct(*self._order)
        summaries = (
            with_blocks.filter(self._in_cut_group)
            .groupBy(*self._keys, "_block")
            .agg(*(fn.summary(sort_key).alias(name) for name, fn in functions.items()))
        )
        window = Window.partitionBy(*self._keys).orderBy("_block")
        carries = summaries.withColumns(
            {name: fn.carry(name, window) for name, fn in functions.items()}
        )
        return carries.toDF(*(f"_carry_{column}" for column in carries.columns))

"""Physical table layout: rows distributed evenly across files and sorted within each file."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# One task sorts and writes a whole file. This limit bounds task size regardless of table size.
ROWS_PER_FILE = 200_000


def compute_file_count(df: DataFrame) -> int:
    """Return the number of files needed to write a materialized DataFrame with up to about ``ROWS_PER_FILE`` rows each."""
    return math.ceil(df.count() / ROWS_PER_FILE)


def repartition_and_sort(
    df: DataFrame, sort_by: Sequence[str], file_count: int | None = None
) -> DataFrame:
    """Repartition ``df`` round-robin and sort within each partition.

    Partitioning by the sort key instead would put a skewed value, such as a dominant year, into one file. If
    ``file_count`` is omitted, Spark chooses the partition count based on data size.
    """
    repartitioned_df = (
        df.hint("rebalance") if file_count is None else df.repartition(file_count)
    )
    return repartitioned_df.sortWithinPartitions(*sort_by)

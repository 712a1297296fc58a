"""Deterministic hash-based sampling. Draws depend only on row values, so retried tasks produce the same sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specyard.functions.text import ColumnOrName


def uniform_hash(*cols: ColumnOrName) -> Column:
    """Hash ``cols`` to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: ColumnOrName) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting, ordered by hash. Inputs within the limit are returned in full.

    Rows are pre-filtered on the hash so that the combined output of all tasks is only slightly above ``max_rows``.
    """
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(uniform_hash(*key_cols) < fraction)
        .orderBy(uniform_hash(*key_cols))
        .limit(max_rows)
    )

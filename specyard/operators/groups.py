"""Skew-resistant group operations that stay parallel when one key accounts for a large fraction of the rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specyard.functions.text import ColumnOrName, quoted
from specyard.session import fits_broadcast, shuffle_partitions
from specyard.storage.scratch import materialize, materialize_with_count

# An aggregate function, such as F.min or F.sum, and its input column.
GroupAggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName]

# The Bloom filter uses one 64-bit word for every few keys. At the cap, more keys only raise the false positive rate.
MAX_FILTER_WORDS = 2**20
_KEYS_PER_WORD = 4


def compute_salt(rows: DataFrame, *columns: ColumnOrName) -> Column:
    """Return a salt that spreads a group's rows across shuffle partitions and is deterministic across task retries."""
    return F.pmod(
        F.xxhash64(*columns), F.lit(8 * shuffle_partitions(rows.sparkSession))
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in ``place``.

    Spark plans a filter on row_number as a window group limit applied before the shuffle, so even the largest group
    shuffles only ``limit`` rows per map task. Limits above the optimizer's threshold use a salted first pass instead.
    """

    def apply_limit(candidates: DataFrame, *extra_keys: Column) -> DataFrame:
        window = Window.partitionBy(*keys, *extra_keys).orderBy(*order)
        return candidates.withColumn("place", F.row_number().over(window)).filter(
            f"place <= {limit}"
        )

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = apply_limit(rows, compute_salt(rows, *map(quoted, rows.columns)))
    return apply_limit(rows)


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row of each group by ``order``, with all its columns."""
    return top_n_per_group(rows, keys, [F.desc(column) for column in order], 1).drop(
        "place"
    )


def oldest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row of each group by ``order``, with all its columns."""
    return top_n_per_group(rows, keys, order, 1).drop("place")


def with_group_sizes(
    selected: DataFrame, rows: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add each group's row count in ``rows`` to a few ``selected`` rows per group. Null keys also form a group."""
    sizes = rows.groupBy(*keys).count().toDF(*(f"_{key}" for key in keys), name)
    join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return selected.join(sizes, join_condition).select(*selected.columns, name)


def _aggregate_with_salt(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: ColumnOrName,
    aggs: Mapping[str, GroupAggregate],
) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` with a ``_salt`` column, and each group's aggregates replicated for each of its salts."""
    salted = rows.withColumn("_salt", compute_salt(rows, row_id))
    aggregated = salted.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"),
        *(agg_func(column).alias(name) for name, (agg_func, column) in aggs.items()),
    )
    return salted, aggregated.withColumn("_salt", F.explode("_salt"))


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a materialized ``table`` with few rows per key.

    The table is broadcast if its size in bytes allows. Otherwise the rows are salted by ``row_id``, and each table row
    is replicated for the salts that occur with its join key. Neither strategy depends on adaptive query execution.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    salted = rows.withColumn("_salt", compute_salt(rows, row_id))
    salts = salted.groupBy(*keys).agg(F.collect_set("_salt").alias("_salt"))
    replicated = table.join(salts, list(keys)).withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], row_id: ColumnOrName, **aggs: GroupAggregate
) -> DataFrame:
    """Add group aggregates to every row, like a window function but without shuffling a whole group to one task.

    Only partial aggregates are merged, and the results are joined back salted by ``row_id``. Keys must not be null.
    """
    salted, aggregated = _aggregate_with_salt(rows, keys, row_id, aggs)
    return salted.join(aggregated, [*keys, "_salt"]).drop("_salt")


def _filter_candidate_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep all rows with duplicate keys, plus a few false positives, using a broadcast Bloom filter of key hashes."""
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    dup_hashes, key_count = materialize_with_count(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    # The low 30 bits of a hash select five bit positions within a word; the remaining bits select the word.
    word_index = f"pmod(shiftright(_hash, 30), {min(key_count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in range(0, 30, 6)
    )
    words = materialize(
        dup_hashes.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({mask}) AS _bits")
        )
    )
    candidates = hashed.join(
        F.broadcast(words), F.expr(f"{word_index} = _word AND (_bits | {mask}) = _bits")
    )
    return candidates.drop("_hash", "_word", "_bits")


def find_duplicates_by_key(
    rows: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Return the rows whose key occurs more than once, excluding rows with a null in any key column.

    Nearly all unique rows are filtered out map-side, so only their key hashes are shuffled. The Bloom filter's false
    positives are then removed by comparing exact keys.
    """
    candidates = _filter_candidate_duplicates(
        rows.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)), keys
    )
    false_positives = materialize(
        candidates.groupBy(*keys).agg(F.expr("count(1) AS _size")).filter("_size = 1")
    )
    # Avoid an anti join: Spark would push it below the Bloom filter, where it might shuffle every row.
    return (
        skew_join(candidates, false_positives, keys, row_id, "left")
        .filter("_size IS NULL")
        .drop("_size")
    )


def varying_columns(columns: Iterable[str]) -> Column:
    """Return an aggregate expression listing the columns that vary within a group, sorted and comma-separated.

    Comparison is null-safe. The aggregation state holds only each column's min, max and count.
    """
    name_exprs = []
    for name in sorted(columns):
        column = quoted(name)
        varies = (
            f"min({column}) != max({column}) OR count({column}) NOT IN (0, count(1))"
        )
        name_exprs.append(F.when(F.expr(varies), name))
    return F.concat_ws(",", *name_exprs)

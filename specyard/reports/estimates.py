"""Approximate profiling with mergeable sketches, which scans the data once and shuffles only a few kilobytes per task."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specyard.functions.evaluation import evaluate_once
from specyard.functions.text import quoted, row_hash
from specyard.operators.conform import select_valid_measures
from specyard.operators.ordered import OrderedGroups, running
from specyard.operators.profile import unpivot_non_null
from specyard.schemas import SPEC_COLUMNS, WEIGHT_COLUMNS
from specyard.session import shuffle_partitions, create_small_dataframe

# HyperLogLog with 2^14 registers takes 16 KB at most and has a standard error of 0.8%.
HLL_PRECISION = 14

# A sketch's rank error is at most the value count divided by this accuracy. Merging quantile grids doubles that bound.
QUANTILE_ACCURACY = 1_000
_GRID_POINTS = QUANTILE_ACCURACY // 2


def _sketch_merge_group(df: DataFrame) -> Column:
    """Return a grouping key for partial aggregation, so that no single task has to merge every task's sketch."""
    return (F.spark_partition_id() % shuffle_partitions(df.sparkSession)).alias("tasks")


def _build_sketch_aggregates(
    columns: Sequence[str], sketch_function: str, size: int
) -> list[Column]:
    """Build a same-named struct aggregate for each column, holding its non-null count (``filled``) and ``sketch``."""
    return [
        F.expr(
            f"named_struct('filled', count({name}), 'sketch', {sketch_function}({name}, {size})) AS {name}"
        )
        for name in map(quoted, columns)
    ]


def estimate_column_cardinality(
    records: DataFrame, columns: Sequence[str] = SPEC_COLUMNS
) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count, per run and overall (null ``run_id``)."""
    # Hash the values first because the sketch ignores empty strings.
    hashes = F.struct(
        *(
            F.expr(f"nvl2({name}, xxhash64({name}), NULL) AS {name}")
            for name in map(quoted, columns)
        )
    )
    hashed = records.select("run_id", evaluate_once(hashes).alias("hashes")).select(
        "run_id", "hashes.*"
    )
    partial_sketches = hashed.groupBy("run_id", _sketch_merge_group(records)).agg(
        *_build_sketch_aggregates(columns, "hll_sketch_agg", HLL_PRECISION)
    )
    # Placeholder rows ensure that each column has an overall row even when the input is empty.
    placeholder_rows = create_small_dataframe(
        records.sparkSession, [(column,) for column in columns], "column_name string"
    )
    return (
        partial_sketches.unpivot(["run_id", "tasks"], None, "column_name", "summary")
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .withColumn("run_id", F.expr("explode(array_distinct(array(run_id, NULL)))"))
        .groupBy("run_id", "column_name")
        .agg(
            F.expr("coalesce(sum(summary.filled), 0) AS non_null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("summary.sketch")).alias(
                "distinct_estimate"
            ),
        )
    )


def summarize_runs(
    records: DataFrame, columns: Sequence[str] = SPEC_COLUMNS
) -> DataFrame:
    """Compute each run's ``row_count`` and an HLL ``sketch`` of its distinct rows, as input to :func:`estimate_growth`."""
    hashed = records.select("run_id", evaluate_once(row_hash(columns)).alias("hash"))
    partial_sketches = hashed.groupBy("run_id", _sketch_merge_group(records)).agg(
        *_build_sketch_aggregates(["hash"], "hll_sketch_agg", HLL_PRECISION)
    )
    return partial_sketches.groupBy("run_id").agg(
        F.sum("hash.filled").alias("row_count"),
        F.hll_union_agg("hash.sketch").alias("sketch"),
    )


def estimate_growth(summaries: DataFrame) -> DataFrame:
    """Compute row counts and approximate distinct row counts, both per run and cumulatively."""
    cumulative = OrderedGroups(summaries, [], ["run_id"]).annotate(
        summaries,
        rows_so_far=running("row_count"),
        sketch_so_far=running("sketch", F.hll_union_agg, F.hll_union),
    )
    return cumulative.selectExpr(
        "run_id",
        "row_count",
        "rows_so_far",
        "hll_sketch_estimate(sketch) AS distinct_estimate",
        "hll_sketch_estimate(sketch_so_far) AS distinct_so_far_estimate",
    )


def estimate_weight_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute the count and approximate percentiles of valid weights per type and weight column.

    Each group of tasks produces a grid of quantiles. The grids are then merged, weighted by each group's value count.
    """
    weights = unpivot_non_null(
        select_valid_measures(records, WEIGHT_COLUMNS, keep=["type"]),
        WEIGHT_COLUMNS,
        keep=["type"],
    )
    probabilities = ", ".join(
        f"{(step + 0.5) / _GRID_POINTS}D" for step in range(_GRID_POINTS)
    )
    grid = F.expr(
        f"percentile_approx(value, array({probabilities}), {QUANTILE_ACCURACY}) AS grid"
    )
    partial_grids = weights.groupBy(
        "type", "column_name", _sketch_merge_group(records)
    ).agg(F.expr("count(1) AS filled"), grid)
    value_window = Window.partitionBy("type", "column_name").orderBy("value")
    cumulative = partial_grids.selectExpr(
        "type", "column_name", "filled", "explode(grid) AS value"
    ).withColumns(
        {
            "so_far": F.sum("filled").over(value_window),
            "in_all": F.sum("filled").over(
                value_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    estimates = F.array(
        *(
            F.expr(f"min(if(so_far / in_all >= {percentile} / 100, value, NULL))")
            for percentile in percentiles
        )
    )
    return (
        cumulative.groupBy("type", "column_name")
        .agg(
            F.expr(f"sum(filled) DIV {_GRID_POINTS} AS value_count"),
            estimates.alias("estimates"),
        )
        .selectExpr(
            "* EXCEPT (estimates)",
            *(
                f"estimates[{index}] AS p{percentile:02d}"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequent_values(
    records: DataFrame, columns: Sequence[str] = SPEC_COLUMNS, min_support: float = 0.01
) -> DataFrame:
    """Find all values with a relative frequency of at least ``min_support`` in their column, and none below half of it.

    A frequent-items sketch with m counters overestimates relative frequency by at most 3.5 / m. The sketch is sized
    to keep this error within a quarter of ``min_support``.
    """
    num_counters = ceil(14 / min_support)
    top_k = ceil(2 / min_support) + 1
    partial_sketches = records.groupBy(_sketch_merge_group(records)).agg(
        *_build_sketch_aggregates(columns, "approx_top_k_accumulate", num_counters)
    )
    merged = (
        partial_sketches.unpivot("tasks", None, "column_name", "summary")
        .groupBy("column_name")
        .agg(
            F.sum("summary.filled").alias("non_null_count"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(summary.sketch, {num_counters}), {top_k}) AS top"
            ),
        )
    )
    return (
        merged.selectExpr(
            "column_name",
            "non_null_count",
            "inline(top) AS (value_text, count_estimate)",
        )
        .filter(
            f"value_text IS NOT NULL AND count_estimate >= {0.75 * min_support} * non_null_count"
        )
        .select("column_name", "value_text", "non_null_count", "count_estimate")
    )

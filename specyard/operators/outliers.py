"""Iterative sigma clipping: remove values far from their group's mean until no outliers remain."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specyard.operators.groups import skew_join
from specyard.storage.scratch import materialize, materialize_with_sum

_HAS_OUTLIERS_EXPR = (
    "least < greatest AND (mean - least > reach OR greatest - mean > reach)"
)


def clip_outliers(
    df: DataFrame, key_col: str, value_col: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Clip the finite doubles in ``value_col`` at ``num_stddevs`` sample standard deviations per non-null ``key_col``.

    The result contains the counts before (``value_count``) and after (``kept_count``) clipping, the number of
    ``passes`` that removed values, and the ``least``, ``greatest`` and ``mean`` of the retained values. The input is
    scanned once, and each pass then aggregates the value counts. Retained values always form an interval, so a pass
    needs only the previous pass's statistics.
    """
    values = df.select(F.col(key_col).alias("key"), F.col(value_col).alias("value"))
    histogram = materialize(
        values.groupBy("key", "value").agg(F.expr("count(1) AS repeats"))
    ).dropna()
    stats = _compute_weighted_moments(histogram, ["key"], num_stddevs).withColumn(
        "value_count", F.col("kept_count")
    )
    converged = []
    while True:
        groups, unconverged_count = materialize_with_sum(
            stats, f"int({_HAS_OUTLIERS_EXPR})"
        )
        converged.append(
            groups.filter(f"NOT ({_HAS_OUTLIERS_EXPR})").selectExpr(
                "*", f"{len(converged)}L AS passes"
            )
        )
        if not unconverged_count:
            break
        with_stats = skew_join(
            histogram, groups.filter(_HAS_OUTLIERS_EXPR), ["key"], "value"
        )
        inliers = with_stats.filter(
            "value BETWEEN least AND greatest AND abs(value - mean) <= reach"
        )
        stats = _compute_weighted_moments(inliers, ["key", "value_count"], num_stddevs)
    columns = ("value_count", "kept_count", "passes", "least", "greatest", "mean")
    return reduce(DataFrame.unionByName, converged).select(
        F.col("key").alias(key_col), *columns
    )


def _compute_weighted_moments(
    histogram: DataFrame, keys: list[str], num_stddevs: float
) -> DataFrame:
    """Compute weighted moments without a raw sum of squares, which one extreme value makes numerically unstable.

    Values are bucketed by frequency, Spark's stable variance is computed per bucket, and the few buckets are combined.
    """
    partials = histogram.groupBy(*keys, "repeats").agg(
        F.sum("repeats").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.avg("value").alias("centre"),
        F.var_pop("value").alias("variance"),
    )
    window = Window.partitionBy(*keys)
    stats = partials.withColumn(
        "mean",
        F.sum(F.col("size") * F.col("centre")).over(window)
        / F.sum("size").over(window),
    )
    variance_expr = (
        "try_divide(sum(size * (variance + pow(centre - mean, 2))), sum(size) - 1)"
    )
    return stats.groupBy(*keys, "mean").agg(
        F.sum("size").alias("kept_count"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        (num_stddevs * F.sqrt(F.expr(variance_expr))).alias("reach"),
    )

"""Weight reports: repair unparseable values, impute missing values and compute plausible ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specyard.functions.evaluation import evaluate_once
from specyard.functions.figures import parse_weight_lenient
from specyard.functions.numbers import is_invalid_quantity
from specyard.operators import quantiles
from specyard.operators.conform import select_valid_measures
from specyard.operators.groups import skew_join
from specyard.operators.outliers import clip_outliers
from specyard.operators.profile import unpivot_non_null
from specyard.schemas import WEIGHT_COLUMNS
from specyard.storage.scratch import materialize


def repair_unreadable(records: DataFrame) -> DataFrame:
    """Return the weight values rejected by the strict parser, reparsed to kilograms with the lenient parser."""
    invalid_weights = unpivot_non_null(
        records, WEIGHT_COLUMNS, keep=["record_id"]
    ).filter(is_invalid_quantity("value", "kg"))
    raw_values = invalid_weights.select(
        "record_id", "column_name", evaluate_once(F.col("value")).alias("raw_text")
    )
    return raw_values.withColumns(parse_weight_lenient("raw_text"))


def compute_weight_ratios(weights: DataFrame) -> DataFrame:
    """Compute the exact median ``ratio`` of total to dry weight, per ``type`` and overall (null ``type``)."""
    ratio_counts = (
        weights.selectExpr("type", "total_weight / dry_weight AS ratio")
        .groupBy("type", "ratio")
        .count()
    )
    histogram = (
        ratio_counts.withColumn(
            "type", F.expr("explode(array_distinct(array(type, NULL)))")
        )
        .groupBy("type", "ratio")
        .agg(F.expr("sum(if(ratio IS NULL, 0, count)) AS records"))
        .filter("records > 0")
    )
    cumulative = quantiles.with_cumulative_counts(
        histogram, ["type"], "ratio", "records"
    )
    return cumulative.groupBy("type").agg(quantiles.median("ratio").alias("ratio"))


def fill_missing(records: DataFrame) -> DataFrame:
    """Return both weights for each record. If only one is valid, impute the other (``filled``) from the type's median ratio."""
    weights = select_valid_measures(records, WEIGHT_COLUMNS, keep=["record_id", "type"])
    ratios = materialize(compute_weight_ratios(weights))
    overall_ratio = ratios.filter("type IS NULL").select("ratio").scalar()
    with_ratio = skew_join(weights, ratios, ["type"], "record_id", "left")
    return with_ratio.withColumn(
        "ratio", F.coalesce("ratio", overall_ratio)
    ).selectExpr(
        "record_id",
        "coalesce(dry_weight, try_divide(total_weight, ratio)) AS dry_weight_kg",
        "coalesce(total_weight, dry_weight * ratio) AS total_weight_kg",
        """CASE WHEN dry_weight IS NULL AND dry_weight_kg IS NOT NULL THEN 'dry'
                WHEN total_weight IS NULL AND total_weight_kg IS NOT NULL THEN 'total' END AS filled""",
    )


def compute_plausible_ranges(records: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute the range and mean of dry weights per type after iteratively removing outliers."""
    weights = select_valid_measures(records, ["dry_weight"], keep=["type"])
    return clip_outliers(weights, "type", "dry_weight", num_stddevs).selectExpr(
        "type",
        "value_count",
        "kept_count",
        "int(passes) AS rounds",
        "least AS min_kg",
        "greatest AS max_kg",
        "mean AS mean_kg",
    )

"""Estimate the dry weight from a machine's type and its other quantities.

Weight scales with size, so the model is a log-log linear regression, which Spark solves exactly in one aggregation.
Total weight is by far the strongest predictor, so the type and other quantities are used only when it is missing.
The type is target-encoded as its median log weight in a table saved with the model, so its cardinality is unlimited.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specyard.operators.conform import select_valid_measures
from specyard.operators.groups import skew_join
from specyard.schemas import UNITS
from specyard.storage.scratch import materialize
from specyard.storage.versions import Version, VersionedFolder

logger = logging.getLogger(__name__)

PREDICTORS = tuple(column for column in UNITS if column != "dry_weight")

# A log-scale residual above this (a factor of 1.5) is treated as a misplaced decimal point or a weight in pounds.
MISLABEL_THRESHOLD = 0.4


def _log_transform(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    keep = ["record_id", "type", *keep]
    log_exprs = (f"ln({column}) AS {column}" for column in PREDICTORS)
    measures = select_valid_measures(records, list(UNITS), keep)
    return measures.selectExpr(
        *keep, "dry_weight AS known_kg", "ln(dry_weight) AS label", *log_exprs
    )


def _compute_clip_bounds(examples: DataFrame) -> dict[str, list[float] | None]:
    """Compute bounds for clipping outliers: 1st and 99th percentiles for predictors, min and max for the label."""
    bounds = examples.agg(
        *(
            F.percentile_approx(column, [0.01, 0.99], 500).alias(column)
            for column in PREDICTORS
        ),
        F.expr("if(count(label) > 0, array(min(label), max(label)), NULL) AS label"),
    )
    return bounds.first().asDict()


def _with_features(examples: DataFrame, version: Version) -> DataFrame:
    def build_clip_expr(column: str) -> str:
        low, high = version.facts["ranges"][column] or (0.0, 0.0)
        return f"least(greatest({column}, {low}D), {high}D)"

    fallback_columns = [column for column in PREDICTORS if column != "total_weight"]
    fallback_exprs = [
        "coalesce(typical, 0D)",
        "double(typical IS NULL)",
        *map(build_clip_expr, fallback_columns),
        *(f"double({column} IS NULL)" for column in fallback_columns),
    ]
    features = F.expr(
        f"""if(total_weight IS NULL,
               array(0D, 0D, {', '.join(fallback_exprs)}),
               array(1D, {build_clip_expr('total_weight')}) || array_repeat(0D, {len(fallback_exprs)}))"""
    )
    medians = examples.sparkSession.read.schema("type string, typical double").parquet(
        f"{version.folder}/types"
    )
    return skew_join(examples, medians, ["type"], "record_id", "left").withColumn(
        "features", array_to_vector(features)
    )


def _fit(examples: DataFrame) -> LinearRegressionModel:
    """Fit the regression, then refit with likely mislabelled examples (large residuals) heavily downweighted."""
    regression = LinearRegression(solver="normal", regParam=1e-5)
    is_mislabelled = F.abs(F.col("prediction") - F.col("label")) > MISLABEL_THRESHOLD
    initial_model = regression.fit(examples)
    weighted = initial_model.transform(examples).withColumn(
        "trust", F.when(is_mislabelled, 1e-3).otherwise(1.0)
    )
    return regression.setWeightCol("trust").fit(weighted.drop("prediction"))


def _train(examples: DataFrame, location: str) -> None:
    labelled = examples.filter("label IS NOT NULL")
    with VersionedFolder(examples.sparkSession, location).publish() as version:
        version.facts["ranges"] = _compute_clip_bounds(labelled)
        if version.facts["ranges"]["label"]:
            medians = labelled.groupBy("type").agg(
                F.percentile_approx("label", 0.5, 500).alias("typical")
            )
            medians.write.parquet(f"{version.folder}/types")
            _fit(_with_features(labelled, version)).save(f"{version.folder}/model")


def _predict(examples: DataFrame, location: str) -> DataFrame:
    version = VersionedFolder(examples.sparkSession, location).require_current()
    if not version.facts["ranges"]["label"]:
        return examples.selectExpr(
            "record_id", "known_kg", "double(NULL) AS predicted_kg"
        )
    scored = LinearRegressionModel.load(f"{version.folder}/model").transform(
        _with_features(examples, version)
    )
    low, high = version.facts["ranges"]["label"]
    clipped_weight_expr = f"exp(least(greatest(prediction, {low}D), {high}D))"
    return scored.selectExpr(
        "record_id", "known_kg", f"{clipped_weight_expr} AS predicted_kg"
    )


def train(records: DataFrame, location: str) -> None:
    """Train on the records with a valid dry weight and publish the model at ``location``."""
    _train(materialize(_log_transform(records)), location)


def score(records: DataFrame, location: str) -> DataFrame:
    """Return ``record_id``, ``known_kg`` (the dry weight, if valid) and ``predicted_kg``, which never depends on it."""
    return _predict(_log_transform(records), location)


def median_relative_error(predictions: DataFrame) -> float | None:
    """Return the approximate median relative error of the predictions that have a known weight."""
    return predictions.agg(
        F.expr("percentile_approx(abs(predicted_kg - known_kg) / known_kg, 0.5)")
    ).first()[0]


def train_and_fill(records: DataFrame, held_out: Column, location: str) -> DataFrame:
    """Train without the ``held_out`` records, then predict for those and for all records without a valid weight.

    The holdout error is logged and published at ``<location>/evaluation``.
    """
    examples = materialize(
        _log_transform(
            records.withColumn("held_out", held_out.eqNullSafe(True)), keep=["held_out"]
        )
    )
    _train(examples.filter("NOT held_out"), location)
    predictions = materialize(
        _predict(examples.filter("held_out OR label IS NULL"), location)
    )
    with VersionedFolder(
        records.sparkSession, f"{location}/evaluation"
    ).publish() as evaluation:
        evaluation.facts["median_relative_error"] = median_relative_error(predictions)
    logger.info(
        "held-out median error of the dry weight model: %s",
        evaluation.facts["median_relative_error"],
    )
    return predictions

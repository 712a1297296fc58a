"""Predict a machine's type from its optional columns, so records with a missing type do not have to be rejected.

Naive Bayes is robust to missing values and outliers here, since each is just one token among many, and training
takes a single aggregation regardless of the number of records.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specyard.errors import ConfigurationError
from specyard.operators.conform import select_valid_measures
from specyard.schemas import OPTIONAL_COLUMNS, UNITS
from specyard.storage.scratch import materialize
from specyard.storage.versions import VersionedFolder

logger = logging.getLogger(__name__)

# The model stores one parameter per (type, feature) pair, so these two limits bound its size.
MAX_TYPES = 1_000
NUM_FEATURES = 2**14

# Quantities are binned on a log scale, with each bin about 5% wider than the previous one.
BIN_WIDTH = 0.05


def _tokenize(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``record_id``, ``known_type`` and ``tokens``, which has one hash per binned quantity and text column."""
    text_columns = [column for column in OPTIONAL_COLUMNS if column not in UNITS]
    token_exprs = [
        f"hash('{column}', floor(ln({column}) / {BIN_WIDTH}))" for column in UNITS
    ]
    token_exprs += [
        f"hash('{column}', nullif(trim({column}), ''))" for column in text_columns
    ]
    return select_valid_measures(
        records, list(UNITS), ["record_id", "type", *keep, *text_columns]
    ).selectExpr(
        "record_id",
        "nullif(type, '') AS known_type",
        *keep,
        f"array({', '.join(token_exprs)}) AS tokens",
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES
    ).transform(examples)


def _collect_labels(labelled: DataFrame, max_types: int) -> list[str]:
    """Return the sorted distinct types, without normalizing them."""
    type_rows = labelled.select("known_type").distinct().limit(max_types + 1).collect()
    if len(type_rows) > max_types:
        raise ConfigurationError(
            f"type has more than {max_types} different values; raise max_types if all are meant"
        )
    return sorted(row.known_type for row in type_rows)


def _train(examples: DataFrame, location: str, max_types: int) -> None:
    labelled = examples.filter("known_type IS NOT NULL")
    labels = _collect_labels(labelled, max_types)
    with VersionedFolder(examples.sparkSession, location).publish() as version:
        version.facts["labels"] = labels
        if labels:
            label_index = F.array_position(F.lit(labels), F.col("known_type")) - 1
            # Declare the number of classes so Spark does not need an extra pass over the data to infer it.
            label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(labels)}}
            indexed = _with_features(labelled).select(
                "features", label_index.alias("label", metadata=label_metadata)
            )
            NaiveBayes(smoothing=0.1).fit(indexed).save(f"{version.folder}/model")


def _predict(examples: DataFrame, location: str) -> DataFrame:
    version = VersionedFolder(examples.sparkSession, location).require_current()
    if not version.facts["labels"]:
        return examples.selectExpr(
            "record_id", "known_type", "string(NULL) AS predicted_type"
        )
    model = (
        NaiveBayesModel.load(f"{version.folder}/model")
        .setRawPredictionCol("")
        .setProbabilityCol("")
    )
    predicted_type = F.get(
        F.lit(version.facts["labels"]), F.col("prediction").cast("int")
    ).alias("predicted_type")
    return model.transform(_with_features(examples)).select(
        "record_id", "known_type", predicted_type
    )


def train(records: DataFrame, location: str, max_types: int = MAX_TYPES) -> None:
    """Train on the records that have a type and publish the model at ``location``."""
    _train(_tokenize(records), location, max_types)


def score(records: DataFrame, location: str) -> DataFrame:
    """Return ``record_id``, ``known_type`` (null if missing) and ``predicted_type``, which never depends on it."""
    return _predict(_tokenize(records), location)


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of correct predictions among records with a known type."""
    return predictions.agg(F.expr("avg(int(known_type = predicted_type))")).first()[0]


def train_and_fill(
    records: DataFrame, held_out: Column, location: str, max_types: int = MAX_TYPES
) -> DataFrame:
    """Train without the ``held_out`` records, then predict for those and for all records without a type.

    The holdout accuracy is logged and published at ``<location>/evaluation``.
    """
    examples = materialize(
        _tokenize(
            records.withColumn("held_out", held_out.eqNullSafe(True)), keep=["held_out"]
        )
    )
    _train(examples.filter("NOT held_out"), location, max_types)
    predictions = materialize(
        _predict(examples.filter("held_out OR known_type IS NULL"), location)
    )
    with VersionedFolder(
        records.sparkSession, f"{location}/evaluation"
    ).publish() as evaluation:
        evaluation.facts["accuracy"] = accuracy(predictions)
    logger.info("held-out accuracy of the type model: %s", evaluation.facts["accuracy"])
    return predictions

"""Cluster machines into size and performance segments with k-means, independently of manufacturers' type labels."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specyard.reports.catalog import (
    SIZE_MEASURES,
    get_current_measures,
    log_transform_sizes,
)
from specyard.schemas import MODEL_YEAR_KEY
from specyard.storage.scratch import materialize
from specyard.storage.versions import VersionedFolder


def build_catalog_features(records: DataFrame) -> DataFrame:
    """Return the latest record per model year with log-transformed size measures, dropping those missing any."""
    return log_transform_sizes(get_current_measures(records, SIZE_MEASURES))


def _build_scaling_exprs(scaling: dict[str, list[float]]) -> list[str]:
    return [
        f"({column} - {mean}D) / {stddev or 1.0}D"
        for column, (mean, stddev) in scaling.items()
    ]


def train(
    features: DataFrame, location: str, num_segments: int = 8, seed: int = 0
) -> None:
    """Fit k-means on the standardized measures and publish the scaling parameters and centroids at ``location``."""
    moments = (
        F.array(F.avg(column), F.stddev_pop(column)).alias(column)
        for column in SIZE_MEASURES
    )
    scaling = features.agg(*moments).first().asDict()
    centroids = []
    if None not in scaling[SIZE_MEASURES[0]]:
        vectors = features.select(
            array_to_vector(
                F.expr(f"array({', '.join(_build_scaling_exprs(scaling))})")
            ).alias("features")
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(vectors)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    with VersionedFolder(features.sparkSession, location).publish() as version:
        version.facts.update(scaling=scaling, centres=centroids)


def assign(features: DataFrame, location: str) -> DataFrame:
    """Assign each row a ``segment``: the index of the nearest saved centroid, in ascending order of engine size."""
    model = VersionedFolder(features.sparkSession, location).require_current().facts
    distance_exprs = (
        " + ".join(
            f"pow({expr} - {coordinate}D, 2)"
            for expr, coordinate in zip(
                _build_scaling_exprs(model["scaling"]), centroid
            )
        )
        for centroid in model["centres"]
    )
    distances = features.withColumn(
        "distances",
        F.expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)"),
    )
    return distances.selectExpr(
        "record_id",
        *MODEL_YEAR_KEY,
        "int(array_position(distances, array_min(distances)) - 1) AS segment",
    )


def segment_catalog(records: DataFrame, location: str) -> DataFrame:
    """Train and publish a segmentation model on the current catalog, then assign each model year to a segment."""
    features = materialize(build_catalog_features(records))
    train(features, location)
    return assign(features, location)

"""Reports on the catalog, which holds the latest record for each model year."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specyard.functions.figures import parse_tire_size
from specyard.functions.text import matches, trim_whitespace
from specyard.operators.conform import (
    with_parsed_quantities,
    with_integer_year,
    select_valid_measures,
    filter_valid_model_years,
)
from specyard.operators.groups import (
    top_n_per_group,
    skew_join,
    newest,
    with_group_sizes,
)
from specyard.operators.neighbours import find_cross_owner_neighbours
from specyard.operators.responses import MAX_RECORDS_PER_RESPONSE
from specyard.operators.validate import is_complete
from specyard.schemas import (
    MODEL_YEAR_KEY,
    RECORD_ORDER,
    REQUEST_KEY,
    WEIGHT_COLUMNS,
    WEIGHTS,
)

# Features used to measure similarity in size and performance.
SIZE_MEASURES = ("displacement", "power", "dry_weight")

# Exceeds any distance between two models, since the log of a positive double lies within 745 of zero.
_DISTANCE_UPPER_BOUND = 3_000.0


def get_current_measures(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the catalog's ``record_id``, model year key, ``type`` and ``columns`` parsed as doubles (null if invalid)."""
    return select_valid_measures(
        newest(filter_valid_model_years(records), MODEL_YEAR_KEY, RECORD_ORDER),
        columns,
        keep=["record_id", *MODEL_YEAR_KEY, "type"],
    )


def log_transform_sizes(measures: DataFrame) -> DataFrame:
    """Log-transform ``SIZE_MEASURES`` so that distances reflect ratios, dropping rows where any of them is missing."""
    return measures.dropna(subset=SIZE_MEASURES).withColumns(
        {column: F.ln(column) for column in SIZE_MEASURES}
    )


def get_snapshot_as_of(
    records: DataFrame, runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a point-in-time snapshot of the wide table from runs that completed successfully before ``as_of``."""
    if as_of.tzinfo is None:
        raise ValueError("the moment needs a time zone")
    successful_runs = runs.filter(
        (F.col("run_state") == "success") & (F.col("ended_at") < as_of)
    )
    run_records = skew_join(
        records, successful_runs.select("run_id"), ["run_id"], "record_id", "left_semi"
    )
    valid_records = with_integer_year(run_records.filter(is_complete()))
    return with_parsed_quantities(
        newest(valid_records, MODEL_YEAR_KEY, RECORD_ORDER).select(*records.columns),
        WEIGHTS,
    ).drop("fetched_at")


def limit_records_per_pair(
    records: DataFrame, limit: int = MAX_RECORDS_PER_RESPONSE
) -> DataFrame:
    """Return the first ``limit`` records per make and year, with their rank (``place``) and group size (``pair_records``)."""
    valid_records = with_integer_year(records).dropna(subset=REQUEST_KEY)
    top_records = top_n_per_group(
        valid_records, REQUEST_KEY, RECORD_ORDER, limit
    ).select("record_id", *REQUEST_KEY, "model", "place")
    return with_group_sizes(top_records, valid_records, REQUEST_KEY, "pair_records")


def extract_tire_sizes(records: DataFrame) -> DataFrame:
    """Parse non-blank tire values into notation, width, aspect ratio and rim size, one row per record and ``wheel``."""
    wheels = records.selectExpr(
        "record_id", "stack(2, 'front', front_tire, 'rear', rear_tire) AS (wheel, text)"
    )
    non_blank_tires = wheels.filter(matches("text", r"\S")).withColumn(
        "text", trim_whitespace("text")
    )
    return non_blank_tires.withColumns(parse_tire_size("text")).drop("text")


def summarize_weights(records: DataFrame) -> DataFrame:
    """Aggregate weights over a cube of make, type and year. ``level`` is the grouping ID (make=4, type=2, year=1)."""
    return (
        get_current_measures(records, WEIGHT_COLUMNS)
        .cube("make", "type", "year")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.expr("count(1) AS model_years"),
            F.count("dry_weight").alias("dry_count"),
            F.avg("dry_weight").alias("dry_avg_kg"),
            F.min("dry_weight").alias("dry_min_kg"),
            F.max("dry_weight").alias("dry_max_kg"),
            F.count("total_weight").alias("total_count"),
            F.avg("total_weight").alias("total_avg_kg"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def rank_by_power_to_weight(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` models per type and year by power per kilogram of dry weight."""
    measures = get_current_measures(records, ["power", "dry_weight"]).dropna()
    with_ratio = measures.withColumn("hp_per_kg", F.col("power") / F.col("dry_weight"))
    return top_n_per_group(
        with_ratio, ["type", "year"], [F.desc("hp_per_kg"), "make", "model"], limit
    ).selectExpr(
        "type",
        "year",
        "place",
        "make",
        "model",
        "power AS power_hp",
        "dry_weight AS dry_weight_kg",
        "hp_per_kg",
    )


def compute_weight_changes(records: DataFrame) -> DataFrame:
    """Compute each model year's change in dry weight since the model's previous year with a valid weight."""
    weights = get_current_measures(records, ["dry_weight"]).filter(
        "dry_weight IS NOT NULL"
    )
    # Records are already deduplicated, so each window partition has at most one row per year.
    model_window = Window.partitionBy("make", "model").orderBy("year")
    return weights.select(
        *MODEL_YEAR_KEY,
        F.col("dry_weight").alias("dry_weight_kg"),
        F.lag("year").over(model_window).alias("previous_year"),
        (F.col("dry_weight") - F.lag("dry_weight").over(model_window)).alias(
            "change_kg"
        ),
    )


def find_nearest_competitors(records: DataFrame, k: int = 5) -> DataFrame:
    """Find each model year's exact ``k`` nearest neighbours by ``SIZE_MEASURES`` among other makes in the same year."""
    # Scale year as an extra dimension so that other years exceed the distance bound and one search covers all years.
    points = log_transform_sizes(get_current_measures(records, SIZE_MEASURES)).select(
        F.col("record_id").alias("id"),
        F.xxhash64("make").alias("owner"),
        (F.col("year") * (4 * _DISTANCE_UPPER_BOUND)).alias("year"),
        *SIZE_MEASURES,
    )
    neighbours = find_cross_owner_neighbours(
        points, ["year", *SIZE_MEASURES], k, _DISTANCE_UPPER_BOUND
    )
    return neighbours.selectExpr(
        "id AS record_id",
        "int(place) AS place",
        "neighbour_id AS rival_record_id",
        "distance",
    )

"""Entity resolution for make and model names, and clustering of models by shared platform."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specyard.functions.text import digest, normalize_name, serialize_row, split_words
from specyard.operators.graph import build_edges_by_key, with_connected_components
from specyard.operators.groups import skew_join, with_group_aggregates
from specyard.storage.scratch import materialize

# Composite keys that identify an engine and a chassis, respectively.
SIGNATURES = (
    ("engine", "displacement", "bore_stroke", "compression"),
    ("frame", "wheelbase", "total_length", "total_width", "total_height"),
)


def standardize_makes(records: DataFrame, listed_makes: DataFrame) -> DataFrame:
    """Map each spelling of a make to its most frequent spelling, and flag whether the make is on the request list."""
    spellings = (
        records.groupBy("make")
        .agg(F.expr("count(1) AS record_count"))
        .withColumn("folded", normalize_name("make"))
    )
    with_canonical = with_group_aggregates(
        materialize(spellings).filter("folded != ''"),
        ["folded"],
        "make",
        commonest=(F.min, F.expr("struct(-record_count, make)")),
    )
    make_lookup = listed_makes.select(
        normalize_name("make").alias("folded"), F.lit(True).alias("listed")
    ).distinct()
    return with_canonical.join(make_lookup, "folded", "left").selectExpr(
        "make",
        "record_count",
        "commonest.make AS standard_make",
        "listed IS NOT NULL AS is_listed",
    )


def _build_model_nodes(records: DataFrame) -> DataFrame:
    """Return each distinct make and model with its ``record_count`` and its minimum record ID as the graph ``node``."""
    valid_records = records.dropna(subset=["make", "model"])
    return valid_records.groupBy("make", "model").agg(
        F.expr("count(1) AS record_count"), F.min("record_id").alias("node")
    )


def _generate_typo_patterns(models: DataFrame) -> DataFrame:
    """Generate match keys that two models of a make share exactly when they differ by at most one edit, in the first word.

    Each pattern uses a space as a wildcard, replacing or inserting one character in the first word. Words that share
    a pattern differ by a substitution or insertion at that position, which avoids pairwise name comparisons.
    """
    tokenized = models.withColumn("words", split_words("model")).selectExpr(
        "node",
        "get(words, 0) AS head",
        "concat_ws(' ', slice(words, 2, size(words))) || '\\t' || make AS rest",
    )
    edit_positions = tokenized.selectExpr(
        "*", "explode(sequence(0, 2 * char_length(head))) AS place"
    )
    wildcard_sql = "overlay(head PLACING ' ' FROM int(place DIV 2) + 1 FOR place % 2)"
    return edit_positions.selectExpr(
        "node", f"unhex(md5({wildcard_sql} || '\\t' || rest)) AS pattern"
    )


def standardize_models(records: DataFrame) -> DataFrame:
    """Map each spelling of a model to the most frequent spelling in its connected component of typo variants."""
    models = materialize(_build_model_nodes(records))
    clustered = with_connected_components(
        models, build_edges_by_key(_generate_typo_patterns(models), ["pattern"])
    )
    with_canonical = with_group_aggregates(
        clustered,
        ["component"],
        "node",
        commonest=(F.min, F.expr("struct(-record_count, model)")),
        cluster_size=(F.sum, F.lit(1)),
    )
    return with_canonical.selectExpr(
        "make",
        "model",
        "record_count",
        "commonest.model AS standard_model",
        "cluster_size",
    )


def find_platform_families(records: DataFrame) -> DataFrame:
    """Assign each model to a family: the connected component of models, of any make, linked by shared engines or chassis."""
    signatures = [
        F.when(
            F.expr(" AND ".join(f"{column} != ''" for column in columns)),
            serialize_row(columns),
        )
        for columns in SIGNATURES
    ]
    variants = materialize(
        records.dropna(subset=["make", "model"])
        .groupBy("make", "model", F.array(*signatures).alias("signatures"))
        .agg(F.min("record_id").alias("node"))
    )
    # Each node is a model variant, and the name is an extra match key linking variants of the same model. Engine,
    # chassis and name keys have different field counts, so they cannot collide.
    match_keys = variants.select(
        "node",
        F.explode(F.array_append("signatures", serialize_row(["make", "model"]))).alias(
            "trait"
        ),
    )
    hashed_keys = match_keys.filter("trait IS NOT NULL").withColumn(
        "trait", digest("trait")
    )
    clustered = with_connected_components(
        variants.drop("signatures"), build_edges_by_key(hashed_keys, ["trait"])
    )

    models = materialize(
        clustered.groupBy("component", "make", "model").agg(F.min("node").alias("node"))
    )
    families = models.groupBy("component").agg(
        F.min("node").alias("family_id"),
        F.expr("count(1) AS family_models"),
        F.count_distinct("make").alias("family_makes"),
    )
    return skew_join(models, materialize(families), ["component"], "node").drop(
        "component", "node"
    )

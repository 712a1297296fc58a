"""Test operators against brute-force results, including code paths reached only by large or skewed input."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from specyard.errors import DataQualityError, LoadError
from specyard.operators import (
    conform,
    graph,
    groups,
    json_records,
    neighbours,
    ordered,
    outliers,
    profile,
    quantiles,
)
from specyard.session import create_small_dataframe
from tests.support import (
    assert_tables_equal,
    timestamp_at,
    find_connected_components,
    get_max_shuffle_bytes,
    get_physical_plan,
    records,
    make_spec_record,
    to_sorted_tuples,
    values,
)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(ordered, "MIN_BLOCK_ROWS", 20)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 2,000 rows with many tied timestamps; about a third share a hot key and a fifth have a null key."""
    rng = random.Random(1)
    keys = ["hot"] * 70 + [None] * 40 + [f"k{i}" for i in range(100)]
    rows = [
        (rng.choice(keys), timestamp_at(rng.randrange(3) / 1e7), row_id)
        for row_id in rng.sample(range(10**6), 2000)
    ]
    return (
        create_small_dataframe(spark, rows, "key string, time timestamp, id bigint")
        .repartition(3)
        .cache()
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_blockwise_windows_match_native_windows(skewed, small_blocks, keys):
    ordered_groups = ordered.OrderedGroups(skewed, keys, ["time", "id"])
    window = Window.partitionBy(*keys).orderBy("time", "id")
    for df in (skewed, skewed.filter("id % 97 = 0")):
        actual = ordered_groups.annotate(
            df,
            before=ordered.lag_struct("id"),
            after=ordered.lead_struct("id"),
            place=ordered.position(),
            so_far=ordered.running("id"),
            overall=ordered.total("id"),
        )
        expected = df.withColumns(
            {
                "before": F.lag("id").over(window),
                "after": F.lead("id").over(window),
                "place": F.row_number().over(window).cast("bigint"),
                "so_far": F.sum("id").over(window),
                "overall": F.sum("id").over(Window.partitionBy(*keys)),
            }
        )
        assert "_block" in get_physical_plan(actual)
        assert_tables_equal(
            actual.withColumns(
                {"before": F.col("before.id"), "after": F.col("after.id")}
            ),
            expected,
        )


def test_hot_key_is_split_across_partitions(spark, skewed, small_blocks):
    single_key_df = skewed.withColumn("key", F.expr("if(id < 0, key, 'hot')"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered_groups = ordered.OrderedGroups(single_key_df, ["key"], ["time", "id"])
        numbered_df = ordered_groups.annotate(single_key_df, place=ordered.position())
        partition_ids = [
            partition_id
            for partition_id, _ in to_sorted_tuples(
                numbered_df, "spark_partition_id()", "place"
            )
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(np.bincount(partition_ids)) < len(partition_ids) / 3


def test_row_numbers_across_thousands_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_BLOCK_ROWS", 20)
    monkeypatch.setattr(ordered, "shuffle_partitions", lambda session: 1000)
    df = spark.range(100_000)
    numbered_df = ordered.OrderedGroups(df, [], ["id"]).annotate(
        df, place=ordered.position()
    )
    assert numbered_df.filter("place = id + 1").count() == 100_000


def test_uses_native_window_when_all_groups_are_small(skewed):
    plan = get_physical_plan(
        ordered.OrderedGroups(skewed, ["key"], ["id"]).annotate(
            skewed, place=ordered.position()
        )
    )
    assert "Join" not in plan


def test_exact_quantiles(skewed, small_blocks):
    values_df = skewed.selectExpr("key", "double(id % 700) AS value")
    cumulative_df = quantiles.with_cumulative_counts(
        values_df.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    actual = cumulative_df.groupBy("key").agg(
        quantiles.median("value"), quantiles.percentile("value", 95)
    )
    by_key = {}
    for key, value in to_sorted_tuples(values_df):
        by_key.setdefault(key, []).append(value)
    expected = {
        (key, statistics.median(group), group[-(-95 * len(group) // 100) - 1])
        for key, group in by_key.items()
    }
    assert set(to_sorted_tuples(actual)) == expected


def test_group_aggregates_match_window_aggregates(skewed):
    df = skewed.dropna()
    window = Window.partitionBy("key")
    actual = groups.with_group_aggregates(
        df, ["key"], "id", least=(F.min, "id"), size=(F.sum, F.lit(1))
    )
    assert_tables_equal(
        actual,
        df.withColumns(
            {"least": F.min("id").over(window), "size": F.count("id").over(window)}
        ),
    )


@pytest.mark.parametrize(
    ("filter_words", "threshold"), [(2**20, "10m"), (1, "10m"), (1, "-1")]
)
def test_find_duplicates_is_exact_even_with_saturated_filter(
    spark, monkeypatch, filter_words, threshold
):
    monkeypatch.setattr(groups, "MAX_FILTER_WORDS", filter_words)
    key_expr = "CASE WHEN id < 300 THEN 0 WHEN id < 900 THEN id DIV 2 WHEN id < 2990 THEN id END AS key"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        duplicates_df = groups.find_duplicates_by_key(
            spark.range(3000).selectExpr(key_expr, "id"), ["key"], "id"
        )
        assert_tables_equal(duplicates_df, spark.range(900).selectExpr(key_expr, "id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_unique_rows_are_not_shuffled_when_duplicate_keys_cannot_be_broadcast(spark):
    df = spark.range(20_000).selectExpr(
        "if(id < 1000, id DIV 2, id) AS key", "id", "lpad(id, 1000, 'x') AS text"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        duplicates_df = groups.find_duplicates_by_key(df, ["key"], "id")
        assert sorted(row.id for row in duplicates_df.collect()) == list(range(1000))
        assert get_max_shuffle_bytes(duplicates_df) < 2 * 1000 * 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("limit", [3, 1001])
def test_top_n_per_group(spark, limit):
    df = spark.range(4000).selectExpr("id % 2 AS key", "id")
    expected = sorted((i % 2, i, i // 2 + 1) for i in range(2 * limit))
    assert (
        to_sorted_tuples(groups.top_n_per_group(df, ["key"], ["id"], limit)) == expected
    )


def test_latest_rows_are_preselected_before_shuffle(skewed):
    plan = get_physical_plan(groups.newest(skewed, ["key"], ["time", "id"]))
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "row_number(), 1, Partial"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_salts_keys_when_table_cannot_be_broadcast(spark, how):
    df = spark.range(900).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 7), 6) AS key", "id"
    )
    lookup_df = create_small_dataframe(
        spark,
        [(0, "hot"), (1, "one"), (1, "again"), (9, "unused")],
        "key bigint, note string",
    )
    expected = to_sorted_tuples(df.join(lookup_df, "key", how))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_df = groups.skew_join(df, lookup_df, ["key"], "id", how)
        assert "_salt" in get_physical_plan(
            joined_df
        ) and "Broadcast" not in get_physical_plan(joined_df)
        assert to_sorted_tuples(joined_df) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    rng = random.Random(2)
    node_keys = [
        (node, f"chain {node + step}") for node in range(-40, 40) for step in (0, 1)
    ]
    node_keys += [(node, "star") for node in range(100, 300)]
    node_keys += [
        (rng.randrange(400, 600), f"random {rng.randrange(150)}") for _ in range(300)
    ]
    edges = graph.build_edges_by_key(
        create_small_dataframe(spark, node_keys, "node bigint, key string"), ["key"]
    )
    labelled = to_sorted_tuples(
        graph.with_connected_components(spark.range(-40, 700).toDF("node"), edges)
    )
    assert find_connected_components(labelled) == find_connected_components(
        node_keys + [(node, node) for node in range(-40, 700)]
    )


def test_iterative_sigma_clipping(spark):
    rng = random.Random(3)
    samples = {
        "spread": [round(rng.gauss(150, 10), 1) for _ in range(400)]
        + [1e30, 1500.0, 1400.0, 300.0, 1.0],
        "few values": [0.1] * 50 + [0.2] * 50 + [9.0],
        "equal": [0.1] * 30,
        "alone": [5.0],
    }
    expected = []
    for key, sample in samples.items():
        inliers, iterations = sample, 0
        while len(inliers) > 1:
            mean, max_deviation = statistics.mean(inliers), 3 * statistics.stdev(
                inliers
            )
            within_bounds = [
                value for value in inliers if abs(value - mean) <= max_deviation
            ]
            if within_bounds == inliers:
                break
            inliers, iterations = within_bounds, iterations + 1
        expected.append(
            (
                key,
                len(sample),
                len(inliers),
                iterations,
                min(inliers),
                max(inliers),
                statistics.mean(inliers),
            )
        )
    rows = [(key, value) for key, sample in samples.items() for value in sample] + [
        (None, 1.0),
        ("spread", None),
    ]
    actual = outliers.clip_outliers(
        create_small_dataframe(spark, rows, "type string, kg double"), "type", "kg"
    )
    assert_tables_equal(
        actual, create_small_dataframe(spark, expected, actual.schema.toDDL())
    )


@pytest.mark.parametrize("cell_points", [40, 300, neighbours.MAX_POINTS_PER_CELL])
def test_nearest_neighbours_are_exact_and_break_ties_by_lowest_id(spark, cell_points):
    rng = np.random.default_rng(4)
    clusters = [
        (rng.normal(size=(700, 2)), rng.integers(0, 9, 700)),
        (rng.integers(-20, -10, (500, 2)).astype(float), rng.integers(0, 4, 500)),
        (np.zeros((400, 2)), rng.integers(0, 30, 400)),
        (np.ones((300, 2)), np.full(300, 1)),
        (rng.normal(5, 0.01, size=(400, 2)), np.full(400, 2)),
        (rng.normal(1000, size=(4, 2)), np.array([1, 1, 1, 2])),
        (np.array([[-1000.0, 0.0]]), np.array([3])),
    ]
    coords, owners = map(np.concatenate, zip(*clusters))
    rows = [
        (point_id, owner, x, y)
        for point_id, (owner, (x, y)) in enumerate(
            zip(owners.tolist(), coords.tolist())
        )
    ]
    points_df = create_small_dataframe(
        spark, rows, "id bigint, owner bigint, x double, y double"
    )
    result = neighbours.find_cross_owner_neighbours(
        points_df, ["x", "y"], 5, 100.0, cell_points
    )
    actual = to_sorted_tuples(result, "id", "place", "neighbour_id", "distance")

    distances = np.linalg.norm(coords[:, None] - coords, axis=2)
    distances[owners[:, None] == owners] = np.inf
    nearest = np.sort(distances, axis=1)[:, :5]
    assert [(point_id, rank - 1) for point_id, rank, _, _ in actual] == list(
        zip(*np.nonzero(nearest < 100))
    )
    assert [neighbour_id for _, _, neighbour_id, _ in actual] == np.argsort(
        distances, kind="stable"
    )[:, :5][nearest < 100].tolist()
    for point_id, rank, neighbour_id, distance in actual:
        assert (
            abs(distance - nearest[point_id, rank - 1]) < 1e-12
            and abs(distance - distances[point_id, neighbour_id]) < 1e-12
        )


@pytest.mark.parametrize("order", [["key", "id"], ["time", "id"]])
def test_preview_handles_nulls_and_ties_in_first_sort_column(skewed, order):
    for limit in (3, 900):
        assert profile.preview(skewed, order, limit).collect() == skewed.orderBy(
            *order
        ).take(limit)


def test_get_rows_at_large_offsets(spark):
    df = spark.range(30_000).selectExpr("-id AS id").repartition(5)
    assert to_sorted_tuples(
        profile.get_rows_at_positions(df, ["id"], [0, 29_999, 30_000])
    ) == [(0, -29_999), (29_999, 0)]


def test_normalize_runs_in_single_jvm_stage(spark, sample_dir):
    plan = get_physical_plan(
        conform.normalize(spark.read.parquet(f"{sample_dir}/spec_records.parquet"))
    )
    assert (
        plan.startswith("*(1) Project")
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_strict_normalize_raises_only_on_unparseable_weights(spark):
    accepted_records = [
        make_spec_record(dry_weight=""),
        make_spec_record(),
        make_spec_record(year="soon", total_weight="5"),
    ]
    assert (
        conform.normalize(records(spark, *accepted_records), strict=True).count() == 3
    )
    with pytest.raises(DataQualityError) as exc_info:
        conform.normalize(
            records(
                spark,
                *accepted_records,
                make_spec_record(dry_weight="128kg"),
                make_spec_record(dry_weight=" "),
            ),
            strict=True,
        )
    assert exc_info.value.counts == {"dry_weight": 2}


def test_empty_to_null_is_type_aware(spark):
    df = create_small_dataframe(
        spark,
        [("", 0, False, ""), ("0", 1, True, " ")],
        "a string, b int, c boolean, d string",
    )
    assert to_sorted_tuples(conform.empty_to_null(df, "abc")) == [
        (None, None, None, ""),
        ("0", 1, True, " "),
    ]


def test_union_widens_numeric_types_and_preserves_strings(spark):
    batches = {
        "first": create_small_dataframe(spark, [(2019, 1)], "year int, seats int"),
        "second": create_small_dataframe(
            spark, [(1.5, "x", "MY20")], "seats double, `a.b` string, year string"
        ),
    }
    union_df = conform.union_batches(batches, "batch")
    assert to_sorted_tuples(union_df) == [
        ("first", "2019", 1.0, None),
        ("second", "MY20", 1.5, "x"),
    ]


def test_arbitrary_json_keys_round_trip_as_columns(spark, tmp_path):
    record = '{"": "1", "a": "2", "A": "3", "a_2": "4", "id": "5", "x.`y` z": "6"}'
    json_df = create_small_dataframe(spark, [(1, record)], "id int, t string")
    json_records.records_to_table(json_df, "t", keep=["id"]).write.parquet(
        str(tmp_path / "table")
    )
    unpivoted_df = json_records.unpivot_table(
        spark.read.parquet(str(tmp_path / "table"))
    )
    assert [
        key for _, key in to_sorted_tuples(unpivoted_df, "cell_text", "column_name")
    ] == ["", "a", "A", "a_2", "id", "x.`y` z"]


def test_records_to_table_raises_when_keys_exceed_max_columns(spark):
    json_df = create_small_dataframe(spark, [('{"a": 1, "b": 2, "c": 3}',)], "t string")
    with pytest.raises(LoadError):
        json_records.records_to_table(json_df, "t", max_columns=2)


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(skewed):
    def sample_ids(df, seed):
        return values(profile.sample_per_group(df, ["key"], "id", 5, seed), "id")

    assert (
        sample_ids(skewed, 1)
        == sample_ids(skewed.orderBy(F.desc("id")).repartition(7), 1)
        != sample_ids(skewed, 2)
    )

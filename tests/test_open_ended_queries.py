"""Test queries with no SQL equivalent against brute-force results, error bounds or held-out accuracy."""

import itertools
import json
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from specyard.models import dry_weight, machine_type, segments
from specyard.plans.maintain import update_run_summaries
from specyard.queries import catalog, deliveries, loads, parts_sql, profiles
from specyard.reports import estimates, names
from specyard.schemas import MODEL_YEAR_KEY, SPEC_COLUMNS, WEIGHT_COLUMNS
from specyard.session import count_task_slots
from specyard.sinks import layout
from specyard.sources.tables import read_table
from specyard.storage.versions import VersionedFolder
from tests.support import (
    assert_tables_equal,
    find_connected_components,
    records,
    run_sql,
    make_spec_record,
    to_sorted_tuples,
    write_tables,
)


def run_sql_to_pandas(
    data_dir: str, statement: str = "SELECT * FROM spec_records"
) -> pd.DataFrame:
    return run_sql(data_dir, statement).to_pandas()


def get_catalog_points(data_dir: str) -> pd.DataFrame:
    """Return the latest record per model year with log displacement, power and dry weight as x, y and z, dropping nulls."""
    axes = zip(("displacement", "power", "dry_weight"), "xyz")
    log_columns = ", ".join(
        f"ln({parts_sql.positive_quantity(column)}) AS {axis}" for column, axis in axes
    )
    statement = f"SELECT record_id, make, year, {log_columns} FROM {parts_sql.DATED_RECORDS} QUALIFY {parts_sql.IS_LATEST}"
    return run_sql_to_pandas(data_dir, statement).dropna().set_index("record_id")


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_compaction_preserves_records_and_bounds_file_size_and_count(spark, data_dir):
    result = deliveries.compact_raw_stage(spark, data_dir)
    columns = f"{parts_sql.json_text_columns(MODEL_YEAR_KEY)}, CAST(len(json_keys(record)) AS INTEGER) AS key_count"
    expected = run_sql(data_dir, f"SELECT {columns} FROM {parts_sql.FILE_RECORDS}")
    assert_tables_equal(result.drop("file_name"), expected)
    rows_per_file = Counter(to_sorted_tuples(result, "file_name")).values()
    assert max(rows_per_file) <= 1000 and len(rows_per_file) <= len(expected) / 500 + 1


def test_layout_writes_balanced_sorted_files(spark, data_dir):
    result = loads.even_sorted_layout(spark, data_dir, file_count=5)
    expected = run_sql(
        data_dir,
        f"SELECT record_id, make, year FROM {parts_sql.cast_year('spec_records')}",
    )
    assert_tables_equal(result.select("record_id", "make", "year"), expected)
    files = result.toPandas().sort_values("row_in_file").groupby("file_name")
    assert len(files) == 5 and np.ptp(files.size()) <= 1
    for _, rows in files:
        assert list(rows.row_in_file) == list(range(len(rows)))
        assert rows.year.fillna(-np.inf).is_monotonic_increasing


def test_layout_scales_file_count_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 20)
    file_count = count_task_slots(spark) + 5
    input_records = [
        make_spec_record(record_id=i, year=str(2022 - i % 7))
        for i in range(20 * file_count - 3)
    ]
    result = loads.even_sorted_layout(
        spark, write_tables(tmp_path, spec_records=input_records)
    ).toPandas()
    assert sorted(result.record_id) == list(range(len(input_records)))
    files = result.sort_values("row_in_file").groupby("file_name")
    assert len(files) == file_count and set(files.size()) == {19, 20}
    assert files.year.is_monotonic_increasing.all()


def test_review_sample_is_stratified_by_type(spark, data_dir):
    sample = profiles.review_sample(spark, data_dir).toPandas()
    specs_pdf = run_sql_to_pandas(data_dir)
    by_type = specs_pdf.groupby("type", dropna=False).record_id
    sample = sample.merge(
        specs_pdf.assign(rank=by_type.rank(pct=True), size=by_type.transform("size"))
    )
    assert sample.record_id.is_unique and (sample.type_records == sample["size"]).all()
    assert list(sample.groupby("type", dropna=False).size()) == list(
        by_type.size().clip(upper=50)
    )
    assert 0.35 < (sample["rank"] <= 0.5).mean() < 0.65


def test_cardinality_estimates(spark, data_dir):
    specs_pdf = run_sql_to_pandas(data_dir)
    actual = to_sorted_tuples(profiles.approx_column_cardinality(spark, data_dir))
    runs = {None: specs_pdf, **dict(list(specs_pdf.groupby("run_id")))}
    assert {row[:2] for row in actual} == set(itertools.product(runs, SPEC_COLUMNS))
    for run_id, column, non_null_count, estimate in actual:
        assert non_null_count == runs[run_id][column].count() and is_close(
            estimate, runs[run_id][column].nunique()
        )


def test_growth_estimates(spark, data_dir):
    specs_pdf = run_sql_to_pandas(data_dir)
    actual = to_sorted_tuples(profiles.approx_distinct_rows_by_run(spark, data_dir))
    json_rows = specs_pdf[list(SPEC_COLUMNS)].apply(
        lambda row: json.dumps(list(row)), axis=1
    )
    assert [row[0] for row in actual] == sorted(set(specs_pdf.run_id))
    for (
        run_id,
        row_count,
        cumulative_count,
        distinct_count,
        cumulative_distinct_count,
    ) in actual:
        run_rows = json_rows[specs_pdf.run_id == run_id]
        cumulative_rows = json_rows[specs_pdf.run_id <= run_id]
        assert (row_count, cumulative_count) == (len(run_rows), len(cumulative_rows))
        assert is_close(distinct_count, run_rows.nunique()) and is_close(
            cumulative_distinct_count, cumulative_rows.nunique()
        )


def test_growth_is_estimated_from_run_summaries_only(spark, catalog_table):
    update_run_summaries(
        records(spark, {"make": "a"}, {"model": "a"}, {}), catalog_table
    )
    for _ in range(2):
        update_run_summaries(
            records(spark, {"run_id": 2, "make": "a"}, {"run_id": 2, "make": ""}),
            catalog_table,
        )
    assert to_sorted_tuples(estimates.estimate_growth(catalog_table.read())) == [
        (1, 3, 3, 3, 3),
        (2, 2, 5, 2, 4),
    ]


def test_quantile_estimates(spark, data_dir):
    parsed_weights = ", ".join(
        f"{parts_sql.positive_quantity(name)} AS {name}" for name in WEIGHT_COLUMNS
    )
    unpivot_sql = f"UNPIVOT (SELECT type, {parsed_weights} FROM spec_records) ON dry_weight, total_weight"
    statement = f"SELECT type, name, list(value ORDER BY value) FROM ({unpivot_sql}) GROUP BY ALL"
    groups = {
        (type_, name): np.array(weights)
        for type_, name, weights in to_sorted_tuples(run_sql(data_dir, statement))
    }
    actual = to_sorted_tuples(profiles.approx_weight_quantiles(spark, data_dir))
    assert {row[:3] for row in actual} == {
        (*key, len(weights)) for key, weights in groups.items()
    }
    for type_, name, count, *percentiles in actual:
        for probability, estimate in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), percentiles, strict=True
        ):
            ranks = np.flatnonzero(groups[type_, name] == estimate) + 1
            assert np.abs(ranks - probability * count).min() <= 0.01 * count + 1


def test_frequent_values(spark, data_dir):
    specs_pdf = run_sql_to_pandas(data_dir)
    actual = profiles.frequent_values(spark, data_dir).toPandas()
    for column in SPEC_COLUMNS:
        counts = specs_pdf[column].value_counts()
        reported = actual[actual.column_name == column]
        freqs = counts / counts.sum()
        assert (
            set(freqs.index[freqs >= 0.01])
            <= set(reported.value_text)
            <= set(freqs.index[freqs >= 0.005])
        )
        assert (
            reported.value_text.is_unique
            and (reported.non_null_count == counts.sum()).all()
        )
        assert (
            abs(reported.count_estimate - reported.value_text.map(counts))
            <= 0.005 * counts.sum()
        ).all()


def test_frequent_values_in_high_cardinality_column(spark):
    text_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'too rare' ELSE string(id) END AS text"
    df = spark.range(0, 200_000, numPartitions=20).selectExpr(text_expr)
    ((value, estimate),) = to_sorted_tuples(
        estimates.find_frequent_values(df, ["text"]), "value_text", "count_estimate"
    )
    assert value == "" and abs(estimate - 2000) <= 500


def test_similar_models_match_brute_force_nearest_neighbours(spark, data_dir):
    points = get_catalog_points(data_dir)
    actual = catalog.similar_models(spark, data_dir).toPandas()
    coords = points[["x", "y", "z"]].to_numpy()
    distances = np.linalg.norm(coords[:, None] - coords, axis=2)
    makes = points.make.to_numpy()
    years = points.year.to_numpy()
    distances[(makes[:, None] == makes) | (years[:, None] != years)] = np.inf
    query_idx = points.index.get_indexer(actual.record_id)
    neighbour_idx = points.index.get_indexer(actual.rival_record_id)
    nearest = np.sort(distances, axis=1)[:, :5]
    assert (
        len(actual)
        == np.isfinite(nearest).sum()
        == len(set(zip(query_idx, neighbour_idx)))
        == len(set(zip(query_idx, actual.place)))
    )
    assert np.allclose(actual.distance, distances[query_idx, neighbour_idx])
    assert np.allclose(actual.distance, nearest[query_idx, actual.place - 1])


def is_within_one_edit(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] == right[1:] or left == right[1:] or left[1:] == right


def compute_expected_clusters(counts: Counter) -> list[tuple]:
    tokens = {
        model: re.findall(r"[^\s-]+", model[1].lower(), re.ASCII) for model in counts
    }
    edges = [(model, model) for model in counts]
    for _, models in itertools.groupby(
        sorted(model for model in counts if tokens[model]), key=lambda model: model[0]
    ):
        for pair in itertools.combinations(models, 2):
            (head, *rest), (other_head, *other_rest) = tokens[pair[0]], tokens[pair[1]]
            if rest == other_rest and is_within_one_edit(head, other_head):
                edges += [(model, pair) for model in pair]
    return sorted(
        (
            *model,
            counts[model],
            min(cluster, key=lambda member: (-counts[member], member))[1],
            len(cluster),
        )
        for cluster in find_connected_components(edges)
        for model in cluster
    )


def test_name_clusters(spark, data_dir):
    counts = Counter(
        run_sql_to_pandas(data_dir)[["make", "model"]]
        .dropna()
        .itertuples(index=False, name=None)
    )
    assert to_sorted_tuples(
        catalog.model_name_clusters(spark, data_dir)
    ) == compute_expected_clusters(counts)


def test_name_clusters_are_transitive_and_exclude_transpositions(spark):
    models = [
        "aaaa",
        "aaab",
        "aabb",
        "abbb",
        "xy 1",
        "yx 1",
        "xy 2",
        "🏁z 3",
        "z 3",
        "q-3",
        "",
        " - ",
        "abc d",
        "ab cd",
    ]
    counts = Counter(
        [("Alder", model) for model in models] + [("Alder", "aabb"), ("Birch", "aaaa")]
    )
    df = records(
        spark,
        *(
            make_spec_record(make=make, model=model)
            for make, model in counts.elements()
        ),
    )
    assert to_sorted_tuples(names.standardize_models(df)) == compute_expected_clusters(
        counts
    )


def compute_expected_families(rows: list[dict]) -> list[tuple]:
    edges, first_ids = [], {}
    for row in sorted(rows, key=lambda row: row["record_id"]):
        model = (row["make"], row["model"])
        if None not in model:
            first_ids.setdefault(model, row["record_id"])
            signatures = [
                tuple(row[column] for column in columns) for columns in names.SIGNATURES
            ]
            edges += [
                (model, model),
                *((model, signature) for signature in signatures if all(signature)),
            ]
    return sorted(
        (
            *model,
            min(map(first_ids.get, family)),
            len(family),
            len({make for make, _ in family}),
        )
        for family in find_connected_components(edges)
        for model in family
    )


def test_platform_families(spark, data_dir):
    expected = compute_expected_families(
        run_sql(data_dir, "SELECT * FROM spec_records").to_pylist()
    )
    assert (
        to_sorted_tuples(catalog.shared_platform_families(spark, data_dir)) == expected
    )


def test_platform_families_link_transitively_by_engine_and_chassis(spark):
    engine_columns, chassis_columns = names.SIGNATURES
    chain = [
        make_spec_record(make=f"make {i % 3}", model=str(i))
        | dict.fromkeys(engine_columns, str(i // 2))
        | dict.fromkeys(chassis_columns, str((i + 1) // 2))
        for i in range(40)
    ]
    unlinked = [
        {**chain[0], "model": "apart", "engine": "", "frame": None},
        {**chain[0], "make": None},
    ]
    df = records(spark, *chain, *unlinked)
    actual = to_sorted_tuples(names.find_platform_families(df))
    assert actual == compute_expected_families(df.toArrow().to_pylist())
    assert {row[2:] for row in actual} == {(1, 40, 3), (41, 1, 1)}


def test_type_predictions_beat_majority_class_baseline(spark, sample_dir):
    specs_pdf = run_sql_to_pandas(sample_dir)
    predictions = catalog.predict_missing_type(spark, sample_dir).toPandas()
    is_training = (specs_pdf.type.fillna("") != "") & (specs_pdf.year != "2022")
    assert sorted(predictions.record_id) == sorted(specs_pdf.record_id[~is_training])
    assert set(predictions.predicted_type) <= set(specs_pdf.type[is_training])
    held_out = predictions.dropna()
    baseline_accuracy = (
        held_out.known_type == specs_pdf.type[is_training].mode()[0]
    ).mean()
    assert (held_out.known_type == held_out.predicted_type).mean() > max(
        0.8, baseline_accuracy + 0.3
    )


def test_weight_predictions_beat_median_baseline(spark, sample_dir):
    weights = run_sql_to_pandas(
        sample_dir,
        f"SELECT record_id, year, {parts_sql.positive_quantity('dry_weight')} AS kg FROM spec_records",
    )
    predictions = catalog.predict_missing_dry_weight(spark, sample_dir).toPandas()
    is_training = weights.kg.notna() & (weights.year != "2022")
    assert sorted(predictions.record_id) == sorted(weights.record_id[~is_training])
    assert (
        np.isfinite(predictions.predicted_kg) & (predictions.predicted_kg > 0)
    ).all()
    weight_estimates = (predictions.predicted_kg, weights.kg[is_training].median())
    errors = [
        (abs(estimate - predictions.known_kg) / predictions.known_kg).median()
        for estimate in weight_estimates
    ]
    assert errors[0] < min(0.05, errors[1] / 2)


@pytest.mark.parametrize(
    ("model", "label", "other_value", "metric"),
    [
        (machine_type, "type", "Trail", "accuracy"),
        (dry_weight, "dry_weight", "7 kg", "median_relative_error"),
    ],
)
def test_saved_models_reproduce_predictions_without_label_leakage(
    spark, odd_dir, tmp_path, model, label, other_value, metric
):
    specs_df = read_table(spark, odd_dir, "spec_records")
    is_held_out = F.col("year") == "2022"
    relabelled_df = specs_df.withColumn(
        label, F.when(is_held_out, other_value).otherwise(F.col(label))
    )
    first_df = model.train_and_fill(specs_df, is_held_out, str(tmp_path / "first"))
    second_df = model.train_and_fill(
        relabelled_df, is_held_out, str(tmp_path / "second")
    )
    known_label_column = first_df.columns[1]
    assert first_df.dropna(subset=first_df.columns[2:]).count() == first_df.count() > 0
    assert_tables_equal(
        first_df.drop(known_label_column), second_df.drop(known_label_column)
    )
    assert_tables_equal(
        model.score(
            specs_df.join(first_df, "record_id", "left_semi"), str(tmp_path / "first")
        ),
        first_df,
    )
    assert (
        VersionedFolder(spark, str(tmp_path / "first" / "evaluation"))
        .current()
        .facts[metric]
        >= 0
    )


@pytest.mark.parametrize(
    ("model", "prediction"),
    [(machine_type, "Scooter"), (dry_weight, pytest.approx(90))],
)
def test_models_handle_one_or_zero_training_examples(
    spark, tmp_path, model, prediction
):
    df = records(spark, make_spec_record(dry_weight="90 kg"), {})
    assert to_sorted_tuples(model.train_and_fill(df, F.lit(False), str(tmp_path))) == [
        (2, None, prediction)
    ]
    assert [
        row[2]
        for row in to_sorted_tuples(
            model.train_and_fill(df, F.lit(True), str(tmp_path))
        )
    ] == [None, None]


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    points = get_catalog_points(sample_dir)[["x", "y", "z"]]
    labels = (
        catalog.spec_segments(spark, sample_dir)
        .toPandas()
        .set_index("record_id")
        .segment
    )
    assert sorted(labels.index) == sorted(points.index) and set(labels) == set(range(8))
    scaled = ((points - points.mean()) / points.std(ddof=0)).loc[labels.index]
    squared_distances = (
        (scaled.to_numpy()[:, None] - scaled.groupby(labels).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.2 * (scaled.to_numpy() ** 2).sum()
    )


def test_saved_segments_assign_new_records_when_trained_on_few_points(spark, tmp_path):
    def make_specs_df(*displacements):
        specs = (
            make_spec_record(model=str(i), displacement=cc, power="9", dry_weight="99")
            for i, cc in enumerate(displacements)
        )
        return records(spark, *specs)

    assert to_sorted_tuples(
        segments.segment_catalog(make_specs_df("50", "900", "50"), str(tmp_path)),
        "model",
        "segment",
    ) == [
        ("0", 0),
        ("1", 1),
        ("2", 0),
    ]
    assigned_df = segments.assign(
        segments.build_catalog_features(make_specs_df("1000", "60")), str(tmp_path)
    )
    assert to_sorted_tuples(assigned_df, "model", "segment") == [("0", 1), ("1", 0)]

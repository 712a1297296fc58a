"""Tests that the ML models distinguish every category in their training data."""

import pytest

from specyard.errors import ConfigurationError
from specyard.models import dry_weight, machine_type
from tests.support import records, make_spec_record, to_sorted_tuples


def test_type_spelling_variants_are_distinct_labels(spark, tmp_path):
    train_df = records(
        spark,
        *[
            make_spec_record(type="Off-road", cooling="Air"),
            make_spec_record(type="Offroad", cooling="Liquid"),
        ]
        * 20,
    )
    machine_type.train(train_df, str(tmp_path))
    assert machine_type.accuracy(machine_type.score(train_df, str(tmp_path))) == 1
    with pytest.raises(ConfigurationError):
        machine_type.train(train_df, str(tmp_path), max_types=1)


def test_dry_weight_model_handles_high_cardinality_types(spark, tmp_path):
    train_df = records(
        spark,
        *[
            make_spec_record(type=f"kind {i}", dry_weight=f"{50 + 10 * i} kg")
            for i in range(40)
        ]
        * 3,
    )
    dry_weight.train(train_df, str(tmp_path))
    for known_kg, predicted_kg in to_sorted_tuples(
        dry_weight.score(train_df, str(tmp_path)), "known_kg", "predicted_kg"
    ):
        assert predicted_kg == pytest.approx(known_kg, rel=0.01)

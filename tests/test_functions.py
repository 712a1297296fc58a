"""Tests for column expressions, checked against hand-computed values and Python's built-in parsers."""

import json
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from specyard.functions import strict_json
from specyard.functions.components import extract_component_specs
from specyard.functions.figures import parse_weight_lenient, parse_tire_size
from specyard.functions.numbers import cast_integer, is_invalid_quantity, parse_quantity
from specyard.functions.text import normalize_name, serialize_row, split_words
from specyard.queries.cleaning import standardize_component_text
from specyard.session import create_small_dataframe
from tests.odd_rows import MALFORMED_PAYLOADS
from tests.support import records

HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate_expression(spark, texts, expression) -> list:
    """Evaluate ``expression`` for each input string, supplied in the ``text`` column."""
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return df.select(expression.alias("result")).toArrow()["result"].to_pylist()


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_cast_integer(spark, any_ansi_mode):
    cases = {
        "2022": 2022,
        " 2022\t\n": 2022,
        "+7": 7,
        "007": 7,
        "2022.7": 2022,
        "2022.": 2022,
        ".5": 0,
        "-3.9": -3,
    }
    cases |= {"2019.99999999999999999999": 2019, "-2147483648.9": -(2**31)}
    cases |= dict.fromkeys(
        [
            "2e3",
            "abc",
            "",
            " ",
            ".",
            "+",
            "1.2.3",
            "1 2",
            "2147483648",
            "\xa02019",
            "２０",
            None,
        ]
    )
    assert evaluate_expression(spark, cases, cast_integer("text")) == list(
        cases.values()
    )


def test_parse_quantity(spark, any_ansi_mode):
    cases = {
        "128.0 kg (282.2 pounds)": 128.0,
        "0.0 kg": 0.0,
        "150": 150.0,
        " 75.5  kg": 75.5,
        "1e2 kg": 100.0,
    }
    cases |= {"-.5 kg kg": -0.5, "201.3 kg": 201.3000030517578, "-Infinity": -math.inf}
    invalid_inputs = [
        "128kg",
        "128 KG",
        "1,200.0 kg",
        "282.2 pounds",
        " ",
        " kg",
        "12f kg",
        "0x1p3",
        "inf",
        "1_000",
        "1e",
    ]
    cases |= dict.fromkeys([*invalid_inputs, "", None])
    assert evaluate_expression(spark, cases, parse_quantity("text", "kg")) == list(
        cases.values()
    )
    assert math.isnan(
        evaluate_expression(spark, ["NaN kg"], parse_quantity("text", "kg"))[0]
    )
    invalid_flags = evaluate_expression(spark, cases, is_invalid_quantity("text", "kg"))
    assert [
        text for text, is_invalid in zip(cases, invalid_flags) if is_invalid
    ] == invalid_inputs


def test_parse_weight_lenient(spark):
    cases = {
        "142,5 KG": ("kg", 142.5),
        "1,200.0kg": ("kg", 1200.0),
        "1,2345 kg": ("kg", 1.2345),
        "about 100 Pounds (45 kg)": ("pounds", 100 * 0.45359237),
        "1.2.3 kg or 5 kg": (None, None),
        "n/a": (None, None),
    }
    actual = evaluate_expression(
        spark, cases, F.struct(*parse_weight_lenient("text").values())
    )
    assert [tuple(row.values()) for row in actual] == list(cases.values())


def test_parse_tire_size(spark):
    cases = {
        "180/55-ZR17 58W": ("metric", 180.0, 55, 17),
        "90/100 - 21": ("metric", 90.0, 100, 21),
        "3.50-18": ("inch", 3.5 * 25.4, None, 18),
        "120/70-170": ("other", None, None, None),
        "22x5-12": ("other", None, None, None),
    }
    actual = evaluate_expression(
        spark, cases, F.struct(*parse_tire_size("text").values())
    )
    assert [tuple(row.values()) for row in actual] == list(cases.values())


def test_name_normalization_ignores_case_spaces_and_hyphens_but_preserves_accents(
    spark,
):
    assert evaluate_expression(
        spark, [" Al-DER\tÑ", "-", "a\xa0b"], normalize_name("text")
    ) == ["alderñ", "", "a\xa0b"]
    assert evaluate_expression(spark, [" Swift--125 R", " "], split_words("text")) == [
        ["swift", "125", "r"],
        [],
    ]


def test_serialize_row_has_no_collisions(spark):
    values = [None, "", "-", ":", "1", "1:a", "a", "0:"]
    df = create_small_dataframe(
        spark,
        [(a, b, c) for a in values for b in values for c in values],
        "a string, b string, c string",
    )
    assert df.select(serialize_row("abc")).distinct().count() == len(values) ** 3


def test_record_parsers_accept_only_well_formed_arrays_of_objects(spark):
    # Synthetic, intentionally malformed JSON.
    malformed = [
        *MALFORMED_PAYLOADS,
        None,
        "{}",
        '[{"a":NaN}]',
        '[{"a":1},]',
        '[{"a":01}]',
        '[{"a":"\\x"}]',
        '[{"a":"x\n}]',
        '[""]',
    ]
    malformed += [
        "[{}]]",
        "[{}]}}",
        '[{}],"z":[]',
        '[]},"envelope":{"z":[]',
        "\ufeff[]",
    ]
    malformed += [
        '[{}],"specyard:end-of-text":null}} <html>',
        '["{}"]',
        '["\\u007b}"]',
        "[1.5]",
        "[null]",
        "[[]]",
    ]
    malformed += [
        "[{1.5:2.5}]",
        '[{"a":01.5}]',
        '[{"a":.5e1}]',
        '[{"a":+1.5}]',
        '[{"a":1.5.5}]',
        '[{"a":1.,"b":1.5}]',
    ]
    for parse in (
        strict_json.json_record_count,
        strict_json.json_record_keys,
        strict_json.json_record_texts,
    ):
        assert evaluate_expression(spark, malformed, parse("text")) == [None] * len(
            malformed
        )
    assert evaluate_expression(
        spark, malformed, strict_json.parse_json_records("text", ["a", "make"])
    ) == [None] * len(malformed)
    assert evaluate_expression(
        spark, ["[]", "\n[ {} ,\r\n{} ]\t"], strict_json.json_record_count("text")
    ) == [0, 2]


def test_json_keys_are_case_sensitive_and_duplicates_keep_last_value(spark):
    text = '{"a": 1, "A": 2, "\\u0062": "x", "a": null, "b": [1, {"c": "\\u00e9"}]}'
    assert evaluate_expression(
        spark, [text], strict_json.parse_json_record("text", "ab")
    ) == [{"a": None, "b": '[1,{"c":"é"}]'}]
    (entries,) = evaluate_expression(
        spark, [text], strict_json.parse_json_entries("text")
    )
    assert [tuple(entry.values()) for entry in entries] == [
        ("A", "2"),
        ("a", None),
        ("b", '[1,{"c":"é"}]'),
    ]


@pytest.mark.parametrize(
    "number",
    ["1.50", "2e3", "12345678.9", "1e400", "1234567890.1234567890123", "-0", "-1E-07"],
)
def test_numeric_literals_are_preserved(spark, number):
    record = f'{{"a":{number},"A":[{number},"{{x\\":1.0,"]}}'
    nested_array = f'[{number},"{{x\\":1.0,"]'
    padded_json = f"[ {record.replace(number, f' {number} ')} ]"
    assert evaluate_expression(
        spark, [padded_json], strict_json.json_record_texts("text")
    ) == [[record]]
    assert evaluate_expression(
        spark, [padded_json], strict_json.parse_json_records("text", "aA")
    ) == [[{"a": number, "A": nested_array}]]
    assert evaluate_expression(
        spark, [record], strict_json.parse_json_record("text", "a")
    ) == [{"a": number}]
    assert evaluate_expression(
        spark, [record], strict_json.parse_json_entries("text")["value"]
    ) == [[number, nested_array]]


def test_short_decimal_literals_are_preserved(spark):
    numbers = ",".join(
        f"{integer}.{fraction:02d}".rstrip("0")
        for integer in range(1000)
        for fraction in range(1, 100)
    )
    assert evaluate_expression(
        spark, [f'{{"a":[{numbers}]}}'], strict_json.parse_json_record("text", "a")
    ) == [{"a": f"[{numbers}]"}]


EDGE_CASE_TEXT = st.text("0-.E1:\"'\\[]{}, é\n", max_size=5) | st.sampled_from(
    ["true", "false", "null", '"Infinity"']
)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | EDGE_CASE_TEXT,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(EDGE_CASE_TEXT, children, max_size=2),
    max_leaves=4,
)
JSON_OBJECTS = st.lists(
    st.dictionaries(EDGE_CASE_TEXT, JSON_VALUES, min_size=1, max_size=4),
    min_size=30,
    max_size=30,
)
JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


@HYPOTHESIS_SETTINGS
@given(
    objects=JSON_OBJECTS, indent=st.sampled_from([None, 2]), ascii_only=st.booleans()
)
def test_string_markers_preserve_json_types_and_values(
    spark, objects, indent, ascii_only
):
    def serialize_value(value):
        is_null_or_string = value is None or isinstance(value, str)
        return (
            value
            if is_null_or_string
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    def describe_entry(entry):
        return F.array(
            entry["key"],
            strict_json.infer_json_type(entry["value"]),
            strict_json.strip_string_markers(entry["value"]),
        )

    texts = [json.dumps(obj, indent=indent, ensure_ascii=ascii_only) for obj in objects]
    entries = F.transform(
        strict_json.parse_json_entries(strict_json.mark_ambiguous_strings("text")),
        describe_entry,
    )
    expected = [
        [
            [key, JSON_TYPE_NAMES[type(value)], serialize_value(value)]
            for key, value in obj.items()
        ]
        for obj in objects
    ]
    assert evaluate_expression(spark, texts, entries) == expected


@HYPOTHESIS_SETTINGS
@given(objects=JSON_OBJECTS, rng=st.randoms(use_true_random=False))
def test_json_validation_matches_python_on_fuzzed_input(spark, objects, rng):
    def mutate(text):
        position = rng.randrange(len(text))
        return (
            text[:position]
            + rng.choice(["", "", *'"\\,:[]{} x'])
            + text[position + rng.randrange(2) :]
        )

    def count_records(text):
        try:
            parsed = json.loads(text)
        except ValueError:
            return None
        return (
            len(parsed)
            if isinstance(parsed, list)
            and all(isinstance(item, dict) for item in parsed)
            else None
        )

    texts = [mutate(json.dumps([obj, {}])) for obj in objects for _ in range(10)]
    expected = list(map(count_records, texts))
    assert (
        evaluate_expression(spark, texts, strict_json.json_record_count("text"))
        == expected
    )
    marked_json = strict_json.mark_ambiguous_strings("text")
    assert (
        evaluate_expression(
            spark, texts, F.array_size(strict_json.json_record_keys(marked_json))
        )
        == expected
    )
    assert (
        evaluate_expression(
            spark, texts, F.array_size(strict_json.json_record_texts("text"))
        )
        == expected
    )


SINGLE_DISC_BRAKE = {
    "front_brake_kind": "disc",
    "front_brake_discs": 1,
    "front_anti_lock": False,
}


@pytest.mark.parametrize(
    ("description", "expected"),
    [
        (
            {"front_brakes": "2 x 320 mm rotors. ABS"},
            {
                "front_brake_kind": "disc",
                "front_brake_discs": 2,
                "front_brake_mm": 320,
                "front_anti_lock": True,
            },
        ),
        (
            {"rear_brakes": "Single  disc, 2 pistons, linked.\nabsorbs twin loads"},
            {
                "rear_brake_kind": "disc",
                "rear_brake_discs": 1,
                "rear_brake_pistons": 2,
                "rear_anti_lock": False,
                "linked_brakes": True,
            },
        ),
        (
            {"front_brakes": "Expanding brake"},
            {"front_brake_kind": "drum", "front_anti_lock": False},
        ),
        (
            {"front_suspension": "Inverted Telescopic, 41mm"},
            {"front_suspension_kind": "inverted_fork", "fork_mm": 41},
        ),
        ({"front_brakes": "Single disc, no ABS"}, SINGLE_DISC_BRAKE),
        ({"front_brakes": "Disc. ABS: not available"}, SINGLE_DISC_BRAKE),
        (
            {"front_brakes": "Dual piston caliper single disc"},
            SINGLE_DISC_BRAKE | {"front_brake_pistons": 2},
        ),
        (
            {"front_brakes": "Disc. Two-piston calipers"},
            SINGLE_DISC_BRAKE | {"front_brake_pistons": 2},
        ),
        (
            {"front_brakes": "Twin semi-floating discs"},
            SINGLE_DISC_BRAKE | {"front_brake_discs": 2},
        ),
        (
            {"front_suspension": "Telescopic fork, 120 mm travel"},
            {"front_suspension_kind": "telescopic_fork"},
        ),
        (
            {"front_suspension": "USD, travel 130mm, 43 mm"},
            {"front_suspension_kind": "inverted_fork", "fork_mm": 43},
        ),
        ({"rear_suspension": "Mono shocks"}, {"rear_suspension_kind": "monoshock"}),
        (
            {"rear_suspension": "Two coil-overs, 5 steps"},
            {"rear_suspension_kind": "twin_shock"},
        ),
        (
            {"frame": "Cast alloy beams"},
            {"frame_kind": "twin_spar", "frame_material": "aluminium"},
        ),
        (
            {"frame": "x" * 5000 + " steel"},
            {"frame_kind": "other", "frame_material": "steel"},
        ),
        ({"cooling": "Fins and oil radiator"}, {"cooling_kind": "air_and_oil"}),
        (
            {"fuel_system": "Slide carb, 26 mm"},
            {"fuel_system_kind": "carburettor", "intake_mm": 26},
        ),
        ({"frame": " ", "cooling": ""}, {}),
    ],
)
def test_extract_component_specs(spark, description, expected):
    spec_columns = extract_component_specs()
    actual = (
        records(spark, description)
        .withColumns(spec_columns)
        .select(*spec_columns)
        .first()
        .asDict()
    )
    assert {
        name: value for name, value in actual.items() if value is not None
    } == expected


def test_component_vocabularies_cover_sample_data(spark, sample_dir):
    standardized_pdf = standardize_component_text(spark, sample_dir).toPandas()
    for column in standardized_pdf.filter(like="_kind"):
        categories = standardized_pdf[column].dropna()
        assert categories.nunique() > 1
        assert (categories == "other").mean() < 0.01

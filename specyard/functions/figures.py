"""Extract numeric specs from strings that contain multiple values or that the basic quantity parser rejects."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from specyard.functions.numbers import parse_number
from specyard.functions.text import ColumnOrName, matches

KG_PER_POUND = 0.45359237
MM_PER_INCH = 25.4

DECIMAL_PATTERN = r"(\d++(?:\.\d++)?)"

_ENGINE_SPEED_PATTERN = r"@ (\d{1,6}) RPM"
_BORE_AND_STROKE_PATTERN = rf"^\s*+{DECIMAL_PATTERN} x {DECIMAL_PATTERN} mm"
_METRIC_TIRE_PATTERN = r"^(\d{2,3})/(\d{2,3})[- ZRB]++(\d{2})(?: |\z)"
_INCH_TIRE_PATTERN = r"^(\d\.\d{1,2})-(\d{2})(?: |\z)"
_LENIENT_WEIGHT_PATTERN = r"(?i)(?<![\d,.])([\d,.]++) *+(kg|pounds)"


def extract_number(
    text: ColumnOrName, pattern: str, data_type: str, group: int = 1
) -> Column:
    """Cast a capture group of the first regex match to a number, or return null if there is no match."""
    return F.regexp_extract(text, pattern, group).try_cast(data_type)


def extract_engine_specs() -> dict[str, Column]:
    """Extract power in kilowatts, engine speeds, bore, stroke and compression ratio from their source columns."""
    return {
        "power_kw": extract_number("power", rf"\({DECIMAL_PATTERN} ++kW", "double"),
        "power_rpm": extract_number("power", _ENGINE_SPEED_PATTERN, "int"),
        "torque_rpm": extract_number("torque", _ENGINE_SPEED_PATTERN, "int"),
        "bore_mm": extract_number("bore_stroke", _BORE_AND_STROKE_PATTERN, "double", 1),
        "stroke_mm": extract_number(
            "bore_stroke", _BORE_AND_STROKE_PATTERN, "double", 2
        ),
        "compression_ratio": extract_number(
            "compression", rf"^\s*+{DECIMAL_PATTERN}:1\s*+\z", "double"
        ),
    }


def parse_tire_size(trimmed_text: ColumnOrName) -> dict[str, Column]:
    """Parse a tire size into its ``notation`` (metric ``180/55-ZR17``, inch ``3.50-18`` or other) and dimensions."""
    is_metric = matches(trimmed_text, _METRIC_TIRE_PATTERN)
    is_inch = matches(trimmed_text, _INCH_TIRE_PATTERN)
    return {
        "notation": F.when(is_metric, "metric")
        .when(is_inch, "inch")
        .otherwise("other"),
        "width_mm": F.coalesce(
            extract_number(trimmed_text, _METRIC_TIRE_PATTERN, "double", 1),
            extract_number(trimmed_text, _INCH_TIRE_PATTERN, "double", 1) * MM_PER_INCH,
        ),
        "aspect_percent": extract_number(trimmed_text, _METRIC_TIRE_PATTERN, "int", 2),
        "rim_inches": F.coalesce(
            extract_number(trimmed_text, _METRIC_TIRE_PATTERN, "int", 3),
            extract_number(trimmed_text, _INCH_TIRE_PATTERN, "int", 2),
        ),
    }


def parse_weight_lenient(text: ColumnOrName) -> dict[str, Column]:
    """Parse a weight into ``found_unit`` and ``weight_kg``, accepting any case or spacing, pounds, and commas.

    A comma followed by exactly three digits is a thousands separator; any other comma is a decimal separator.
    """
    number_text = F.regexp_extract(text, _LENIENT_WEIGHT_PATTERN, 1)
    ungrouped_text = F.regexp_replace(number_text, r",(?=\d{3}(?!\d))", "")
    weight = parse_number(F.regexp_replace(ungrouped_text, ",", "."))
    is_pounds = matches(
        F.regexp_extract(text, _LENIENT_WEIGHT_PATTERN, 2), "(?i)pounds"
    )
    return {
        "found_unit": F.when(
            weight.isNotNull(), F.when(is_pounds, "pounds").otherwise("kg")
        ),
        "weight_kg": F.when(is_pounds, weight * KG_PER_POUND).otherwise(weight),
    }

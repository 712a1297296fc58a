"""Extract categories and numeric specs from free-text brake, suspension, frame, cooling and fuel system descriptions.

Each pattern dictionary maps a category to a keyword regex. The first category that matches anywhere in the description
takes precedence, so more specific categories are listed first.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from specyard.functions.figures import extract_number
from specyard.functions.text import matches

BRAKE_TYPE_PATTERNS = {
    "disc": r"dis[ck]s?|rotors?",
    "drum": r"drums?|expanding",
}
FRONT_SUSPENSION_PATTERNS = {
    "inverted_fork": r"inverted|reversed|upside[- ]down|usd",
    "link": r"(?:leading|trailing) +(?:arm|link)|girder|springer|wishbones?|a-arms?",
    "telescopic_fork": r"telescopic|forks?",
}
REAR_SUSPENSION_PATTERNS = {
    "unit_swing": r"swing +unit|unit +swing",
    "twin_shock": r"(?:two|twin|dual|double) +(?:coil|shock|strut|spring)s?",
    "monoshock": r"mono(?:[- ]?shocks?)?|single +shock|struts?",
    "rigid": r"rigid|hardtail",
}
FRAME_TYPE_PATTERNS = {
    "underbone": r"step[- ]through|underbone",
    "trellis": r"trellis|lattice",
    "cradle": r"cradle|loop",
    "backbone": r"backbone|spine",
    "twin_spar": r"beams?|spars?|perimeter",
    "box": r"box|monocoque",
    "diamond": r"diamond",
}
FRAME_MATERIAL_PATTERNS = {
    "steel": r"steel|chrom[eo]?[- ]?moly",
    "carbon": r"carbon",
    "aluminium": r"alumini?um|alloy +(?:beam|box|frame|spar|tube)s?",
}
COOLING_TYPE_PATTERNS = {
    "liquid": r"liquid|water|coolant",
    "air_and_oil": r"oil",
    "forced_air": r"forced|fan",
    "air": r"air|airflow|fins|finned",
}
FUEL_SYSTEM_PATTERNS = {
    "injection": r"inject(?:ion|ors?|ed)|efi|fi",
    "carburettor": r"carbs?|carburett?[eo]rs?",
}

NUMBER_WORDS = {
    "one": 1,
    "single": 1,
    "two": 2,
    "twin": 2,
    "dual": 2,
    "double": 2,
    "three": 3,
    "four": 4,
    "six": 6,
}

# "Dual" refers to discs only if no other component is named in between, so "dual piston single disc" must not match.
_NON_DISC_TERM_PATTERN = r"(?:pistons?|pots?|call?ipers?|channel|single)\b"
_DUAL_DISC_PATTERN = rf"(?:two|twin|dual|double|2 *x)(?:[ -]+(?!{_NON_DISC_TERM_PATTERN})\w+){{0,4}}[ -]+(?:dis[ck]|rotor)s?"
_ABS_PATTERN = r"abs|anti[- ]?lock"
_LINKED_BRAKES_PATTERN = r"linked|combined|cbs"
_PISTON_COUNT_PATTERN = rf"(?i)\b(\d|{'|'.join(NUMBER_WORDS)})[- ]+(?:piston|pot)s?\b"

# Treat a length in millimetres as a diameter unless adjacent keywords identify it as travel or stroke.
_MILLIMETRES_PATTERN = r"(?i)(?<![\d.])(\d{2,3}) *mm\b"
_TRAVEL_KEYWORD_PATTERN = r"(?:travel|stroke)\b"
_TRAVEL_DISTANCE_PATTERN = (
    rf"(?i)\d+ *mm(?: *\([^()]{{0,20}}\))? +(?:of +)?(?:wheel +)?{_TRAVEL_KEYWORD_PATTERN}(?![ :]*\d)"
    rf"|{_TRAVEL_KEYWORD_PATTERN}[ :]*(?:of +)?\d+ *mm"
)


def _has_non_negated_keyword(column: str, pattern: str) -> Column:
    """Check for a keyword match, ignoring negated mentions such as "no ABS", "non-ABS" or "ABS: none"."""
    negation_lookbehind = r"(?<!\b(?:no|non|not|without|w/o)[ -]{1,3})"
    negation_lookahead = (
        r"(?!:? *not (?:available|fitted|included)\b| *: *(?:no|none)\b)"
    )
    return matches(
        column,
        rf"(?i)\b(?=(?:{pattern})\b){negation_lookbehind}(?:{pattern})\b{negation_lookahead}",
    )


def _extract_diameter_mm(column: str) -> Column:
    return extract_number(
        F.regexp_replace(column, _TRAVEL_DISTANCE_PATTERN, ""),
        _MILLIMETRES_PATTERN,
        "int",
    )


def _extract_piston_count(column: str) -> Column:
    counts = NUMBER_WORDS | {str(digit): digit for digit in range(1, 10)}
    count_token = F.lower(F.regexp_extract(column, _PISTON_COUNT_PATTERN, 1))
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values()))),
        count_token,
    )


def _when_not_blank(column: str, value: Column) -> Column:
    """Return ``value``, or null (unknown) if the description is null or blank."""
    return F.when(matches(column, r"\S"), value)


def categorize(
    column: str, patterns: Mapping[str, str], otherwise: str | None = "other"
) -> Column:
    """Return the first category in ``patterns`` that matches the description."""
    candidates = [
        F.when(_has_non_negated_keyword(column, pattern), category)
        for category, pattern in patterns.items()
    ]
    return _when_not_blank(column, F.coalesce(*candidates, F.lit(otherwise)))


def _extract_brake_specs(wheel: str) -> dict[str, Column]:
    column = f"{wheel}_brakes"
    disc_count = F.when(
        _has_non_negated_keyword(column, BRAKE_TYPE_PATTERNS["disc"]),
        F.when(_has_non_negated_keyword(column, _DUAL_DISC_PATTERN), 2).otherwise(1),
    )
    return {
        f"{wheel}_brake_kind": categorize(column, BRAKE_TYPE_PATTERNS),
        f"{wheel}_brake_discs": disc_count,
        f"{wheel}_brake_mm": _extract_diameter_mm(column),
        f"{wheel}_brake_pistons": _extract_piston_count(column),
        f"{wheel}_anti_lock": _when_not_blank(
            column, _has_non_negated_keyword(column, _ABS_PATTERN)
        ),
    }


def extract_component_specs() -> dict[str, Column]:
    """Return all standardized component columns. Descriptions that match no known category default to ``other``."""
    return {
        **_extract_brake_specs("front"),
        **_extract_brake_specs("rear"),
        "linked_brakes": _when_not_blank(
            "rear_brakes",
            _has_non_negated_keyword("rear_brakes", _LINKED_BRAKES_PATTERN),
        ),
        "front_suspension_kind": categorize(
            "front_suspension", FRONT_SUSPENSION_PATTERNS
        ),
        "fork_mm": _extract_diameter_mm("front_suspension"),
        "rear_suspension_kind": categorize("rear_suspension", REAR_SUSPENSION_PATTERNS),
        "frame_kind": categorize("frame", FRAME_TYPE_PATTERNS),
        "frame_material": categorize("frame", FRAME_MATERIAL_PATTERNS, otherwise=None),
        "cooling_kind": categorize("cooling", COOLING_TYPE_PATTERNS),
        "fuel_system_kind": categorize("fuel_system", FUEL_SYSTEM_PATTERNS),
        "intake_mm": _extract_diameter_mm("fuel_system"),
    }

"""Parse numbers from strings.

Spark's casts accept nonstandard input (``12f``, ``0x1p3``, ``inf``) and depend on ANSI mode, so these functions
validate the syntax first to give the same results in every session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from specyard.functions.text import ColumnOrName, matches

_PLAIN_DECIMAL_PATTERN = r"^\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
_FRACTION_ONLY_PATTERN = r"^\s*+[+-]?\.\d++\s*+\z"
_NUMBER_PATTERN = (
    r"^\s*+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN)\s*+\z"
)


def cast_integer(text: ColumnOrName) -> Column:
    """Cast a plain decimal string to an int, truncating the fractional part.

    ``' 2019 '``, ``'+2019'`` and ``'2019.7'`` return 2019; ``'2e3'``, ``'MY2019'`` and out-of-range values return null.
    """
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.coalesce(
        F.when(matches(text, _PLAIN_DECIMAL_PATTERN), integer_part),
        F.when(matches(text, _FRACTION_ONLY_PATTERN), 0),
    )


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal with optional sign and exponent, ``NaN`` or ``Infinity``. Return null for any other input."""
    return F.when(matches(text, _NUMBER_PATTERN), text.try_cast(data_type))


def parse_quantity(text: ColumnOrName, unit: str, data_type: str = "float") -> Column:
    """Parse the number before the first ``' <unit>'``, or the whole string if the unit is absent.

    ``'142.5 kg (314.2 pounds)'`` and ``'142.5'`` return 142.5. Units are not inferred or converted, so ``'142.5kg'``
    and ``'314.2 pounds'`` return null.
    """
    return parse_number(F.substring_index(text, f" {unit}", 1), data_type)


def is_invalid_quantity(text: ColumnOrName, unit: str) -> Column:
    """Check whether a string is non-empty but unparseable by :func:`parse_quantity`. Return null for null input."""
    return (F.octet_length(text) > 0) & ~matches(
        F.substring_index(text, f" {unit}", 1), _NUMBER_PATTERN
    )

"""String column expressions. Whitespace means ASCII whitespace, consistent with ``\\s`` in Spark."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` removes only spaces."""
    return F.regexp_replace(text, r"^\s++|(?<!\s)\s++\z", "")


def matches(text: ColumnOrName, pattern: str) -> Column:
    return F.rlike(text, F.lit(pattern))


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name and remove whitespace and hyphens so that spelling variants match."""
    return F.regexp_replace(F.lower(name), r"[\s-]+", "")


def split_words(name: ColumnOrName) -> Column:
    """Split a name into lowercase words on whitespace and hyphens."""
    return F.regexp_extract_all(F.lower(name), F.lit(r"[^\s-]+"), 0)


def shape(text: ColumnOrName) -> Column:
    """Return a format mask with each run of digits replaced by one 9, so ``142.5 kg`` becomes ``9.9 kg``."""
    return F.regexp_replace(text, "[0-9]+", "9")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in input order, or ``''`` if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest of a string, for use as a compact key in shuffles and streaming state."""
    return F.unhex(F.sha2(text, 256))


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of ``columns`` that, unlike plain ``xxhash64``, also depends on which columns are null."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in map(quoted, columns))})"
    )


def serialize_row(columns: Iterable[str]) -> Column:
    """Serialize string ``columns`` into a key that two rows share if and only if all values are null-safe equal.

    Values are length-prefixed and nulls are encoded with a marker, so column boundaries are unambiguous.
    """
    fields_sql = ", ".join(
        f"coalesce(string(octet_length({name})), '-'), {name}"
        for name in map(quoted, columns)
    )
    return F.expr(f"concat_ws(':', {fields_sql})")

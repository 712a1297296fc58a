"""Column lists, keys and definitions of the specification tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The warehouse rejects records that are missing any of these columns.
REQUIRED_COLUMNS = ("make", "model", "year", "type")

# Optional columns of the wide table, in table order.
OPTIONAL_COLUMNS = (
    "bore_stroke",
    "clutch",
    "compression",
    "cooling",
    "displacement",
    "dry_weight",
    "emission",
    "engine",
    "frame",
    "front_brakes",
    "front_suspension",
    "front_tire",
    "front_wheel_travel",
    "fuel_capacity",
    "fuel_consumption",
    "fuel_control",
    "fuel_system",
    "gearbox",
    "ground_clearance",
    "ignition",
    "lubrication",
    "power",
    "rear_brakes",
    "rear_suspension",
    "rear_tire",
    "rear_wheel_travel",
    "seat_height",
    "starter",
    "top_speed",
    "torque",
    "total_height",
    "total_length",
    "total_weight",
    "total_width",
    "transmission",
    "valves_per_cylinder",
    "wheelbase",
)

# Optional columns of the narrow table, in table order.
NARROW_OPTIONAL_COLUMNS = (
    "displacement",
    "engine",
    "power",
    "top_speed",
    "compression",
    "bore_stroke",
    "cooling",
    "fuel_consumption",
    "emission",
    "front_suspension",
    "rear_suspension",
    "front_tire",
    "rear_tire",
    "front_brakes",
    "rear_brakes",
    "dry_weight",
    "total_height",
    "total_length",
    "total_width",
    "starter",
)

SPEC_COLUMNS = REQUIRED_COLUMNS + OPTIONAL_COLUMNS
NARROW_COLUMNS = REQUIRED_COLUMNS + NARROW_OPTIONAL_COLUMNS
WEIGHT_COLUMNS = ("dry_weight", "total_weight")

# The model year is a record's business key; all other columns are its content.
MODEL_YEAR_KEY = ("make", "model", "year")
CONTENT_COLUMNS = ("type", *OPTIONAL_COLUMNS)

# Each API request covers one make and year.
REQUEST_KEY = ("make", "year")

# Sort keys, oldest to newest. The ID breaks ties between equal timestamps.
RECORD_ORDER = ("fetched_at", "record_id")
RESPONSE_ORDER = ("requested_at", "response_id")


@dataclass(frozen=True)
class Quantity:
    """A string column that starts with a numeric value in ``unit``, which is parsed into ``<column>_<suffix>``."""

    column: str
    unit: str
    suffix: str

    @property
    def figure_column(self) -> str:
        return f"{self.column}_{self.suffix}"


WEIGHTS = tuple(Quantity(column, "kg", "kg") for column in WEIGHT_COLUMNS)
LENGTHS = tuple(
    Quantity(column, "mm", "mm")
    for column in (
        "seat_height",
        "total_height",
        "total_length",
        "total_width",
        "wheelbase",
        "ground_clearance",
        "front_wheel_travel",
        "rear_wheel_travel",
    )
)
QUANTITIES = (
    Quantity("displacement", "ccm", "ccm"),
    Quantity("power", "HP", "hp"),
    Quantity("torque", "Nm", "nm"),
    Quantity("top_speed", "km/h", "kmh"),
    Quantity("fuel_capacity", "litres", "l"),
    Quantity("fuel_consumption", "litres/100 km", "l100km"),
    Quantity("emission", "g/km", "gkm"),
    *WEIGHTS,
    *LENGTHS,
)
UNITS = {quantity.column: quantity.unit for quantity in QUANTITIES}


@dataclass(frozen=True)
class TableDefinition:
    """A warehouse table's schema and file layout.

    Non-nullable fields are required. If ``sort_by`` is set, rows are distributed evenly across the table's files and
    sorted by those columns within each file.
    """

    schema: StructType
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]


def text_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a nullable string."""
    return StructType([StructField(column, StringType()) for column in columns])


_REQUIRED_FIELDS = [
    StructField(
        column, IntegerType() if column == "year" else StringType(), nullable=False
    )
    for column in REQUIRED_COLUMNS
]
_WEIGHT_FIELDS = [StructField(weight.figure_column, FloatType()) for weight in WEIGHTS]

NARROW_TABLE = TableDefinition(
    StructType([*_REQUIRED_FIELDS, *text_schema(NARROW_OPTIONAL_COLUMNS)])
)
WIDE_TABLE = TableDefinition(
    StructType([*_REQUIRED_FIELDS, *text_schema(OPTIONAL_COLUMNS), *_WEIGHT_FIELDS]),
    sort_by=("year",),
)

"""Compressed, pipe-delimited files with a manifest, for warehouse bulk loads.

Each row is one line and null is ``\\N``. Backslashes, pipes and line breaks in values are octal-escaped, as in the SQL
``COPY`` text format. CSV is not used because Spark's reader cannot distinguish its null marker from an identical string.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from specyard.errors import StageError
from specyard.functions.evaluation import evaluate_once
from specyard.functions.text import quoted
from specyard.session import shuffle_partitions
from specyard.storage.scratch import observe_row_count
from specyard.storage.versions import VersionedFolder

DELIMITER = "|"
NULL_MARKER = r"\N"

# Escape in this order and unescape in reverse, so escape sequences are never confused with literal text.
_ESCAPES = {
    "\\": r"\134",
    DELIMITER: r"\174",
    "\n": r"\012",
    "\r": r"\015",
    "\ufeff": r"\357\273\277",
}
_MANIFEST_SCHEMA = "file_name string, row_count bigint"


def export_delimited(
    df: DataFrame, location: str, file_count: int | None = None
) -> None:
    """Publish ``df`` as evenly sized gzip files, with a manifest of file names and row counts.

    A warehouse loads one file per worker, so the data is always repartitioned into ``file_count`` files: by default
    one per shuffle partition, and at least four. Nothing is published unless the written row count matches the input.
    """
    spark = df.sparkSession
    values = F.expr(
        f"array({', '.join(f'string({quoted(name)})' for name in df.columns)})"
    )
    repartitioned_df = df.repartition(file_count or max(4, shuffle_partitions(spark)))
    lines_df, observation = observe_row_count(
        repartitioned_df.select(
            F.array_join(F.transform(values, _escape), DELIMITER, NULL_MARKER)
        )
    )
    with VersionedFolder(spark, location).publish() as version:
        lines_df.write.text(f"{version.folder}/data", compression="gzip")
        _count_rows_per_file(spark.read.text(f"{version.folder}/data")).write.json(
            f"{version.folder}/manifest"
        )
        written_count, first_file = (
            _read_manifest(spark, version.folder)
            .agg(F.sum("row_count"), F.min("file_name"))
            .first()
        )
        if (written_count or 0) != observation.get["rows"]:
            raise StageError(
                f"the files in {version.folder} hold {written_count} rows instead of {observation.get['rows']}"
            )
        # Files from the same write are named part-<task>-<write ID>-<number>.
        version.facts["file_pattern"] = (
            f"part-*-{'-'.join(first_file.split('-')[2:-1])}-*"
            if written_count
            else "part-*"
        )


def read_delimited(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read only the files in the manifest. Raise ``StageError`` on a missing file or a row count mismatch."""
    version = VersionedFolder(spark, location).require_current()
    manifest_df = _read_manifest(spark, version.folder)
    exported_df = spark.read.text(
        f"{version.folder}/data", pathGlobFilter=version.facts["file_pattern"]
    )
    actual_counts_df = _count_rows_per_file(exported_df).withColumnRenamed(
        "row_count", "found"
    )
    mismatch = (
        manifest_df.join(actual_counts_df, "file_name", "left")
        .filter("found IS DISTINCT FROM row_count")
        .first()
    )
    if mismatch:
        reason = (
            f"has {mismatch.found} rows instead of {mismatch.row_count}"
            if mismatch.found
            else "is missing or empty"
        )
        raise StageError(f"{mismatch.file_name} in {version.folder} {reason}")

    lines_df = exported_df.select("value", "_metadata.file_name").join(
        manifest_df, "file_name", "left_semi"
    )
    values = F.transform(F.split("value", f"[{DELIMITER}]"), _unescape)
    return lines_df.select(evaluate_once(values).alias("values")).selectExpr(
        *(
            f"CAST(values[{index}] AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for index, field in enumerate(schema)
        )
    )


def _read_manifest(spark: SparkSession, version_dir: str) -> DataFrame:
    return spark.read.json(f"{version_dir}/manifest", _MANIFEST_SCHEMA, mode="FAILFAST")


def _count_rows_per_file(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("_metadata.file_name").agg(F.expr("count(1) AS row_count"))


def _escape(value: Column) -> Column:
    for char, escaped in _ESCAPES.items():
        value = F.replace(value, F.lit(char), F.lit(escaped))
    return value


def _unescape(field: Column) -> Column:
    value = field
    for char, escaped in reversed(_ESCAPES.items()):
        value = F.replace(value, F.lit(escaped), F.lit(char))
    return F.when(~field.contains("\\"), field).when(field != NULL_MARKER, value)

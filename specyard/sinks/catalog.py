"""Warehouse tables in the Spark catalog."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from specyard.errors import LoadError
from specyard.schemas import TableDefinition
from specyard.session import shuffle_partitions
from specyard.sinks.buckets import BucketSpec
from specyard.sinks.layout import repartition_and_sort
from specyard.sinks.table import fit, anti_join_keys
from specyard.storage import files
from specyard.storage.scratch import observe_row_count, materialize_with_count
from specyard.storage.versions import Version, VersionedFolder

_ROOT = "specyard.root"
_VERSION = "specyard.version"
_REQUIRED = "specyard.required"
_SORT_BY = "specyard.sort_by"


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_bucket_spec(version: Version) -> BucketSpec | None:
    return (
        BucketSpec(**version.facts["buckets"]) if "buckets" in version.facts else None
    )


def _data_path(version: Version, bucket_spec: BucketSpec | None) -> str:
    """Return a version's data path: a glob over its bucket directories, or its own directory if it has none."""
    return (
        bucket_spec.pattern(version.folder.rpartition("/")[0])
        if bucket_spec and bucket_spec.parts
        else version.folder
    )


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table. Tables created by this class are stored as Parquet under ``location`` or the warehouse directory.

    Spark drops ``NOT NULL`` constraints on Parquet tables, so the required columns and sort order are stored as table
    properties and enforced on every write. An overwrite publishes a new version directory and then updates the table
    location, so it is atomic and the new data can be derived from the old. The published version is the source of
    truth: a stale or missing catalog entry is repaired on the next access.
    ``file_count`` sets the number of output files per write to a sorted table.

    The first merge hashes rows by merge key into ``bucket_count`` buckets, by default one per shuffle partition. Later
    merges rewrite only the affected buckets. Any client can read a bucketed table, but only this class can write to it.
    """

    spark: SparkSession
    name: str
    location: str | None = None
    file_count: int | None = None
    bucket_count: int | None = None

    def create_if_absent(self, definition: TableDefinition) -> None:
        if not self._exists():
            with self._next_version(self._own_versions(), definition):
                pass

    def definition(self) -> TableDefinition:
        """Return the table definition stored in the catalog."""
        schema = self.read().schema
        properties = self._properties()
        required = json.loads(properties.get(_REQUIRED, "[]"))
        fields = [
            StructField(
                field.name,
                field.dataType,
                field.nullable and field.name not in required,
            )
            for field in schema
        ]
        return TableDefinition(
            StructType(fields), tuple(json.loads(properties.get(_SORT_BY, "[]")))
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        if not self._exists():
            raise LoadError(f"there is no table {self.name}")
        bucket_spec = None if near is None else self._buckets_for(near)
        return (
            self._rows_in(bucket_spec.only(bucket_spec.touched_by(near)))
            if bucket_spec
            else self.spark.table(self.name)
        )

    def append(self, df: DataFrame) -> int:
        definition = self.definition()
        versions = self._versions()
        if bucket_spec := versions and _get_bucket_spec(versions.require_current()):
            conformed_df, row_count = materialize_with_count(fit(df, definition))
            self._add_to_buckets(bucket_spec, conformed_df, definition)
            return row_count
        observed_df, observation = observe_row_count(self._arranged(df, definition))
        observed_df.write.insertInto(self.name)
        return observation.get["rows"]

    def replace(self, df: DataFrame) -> int:
        definition = self.definition()
        versions = self._versions()
        if versions is None:
            # An externally created table is overwritten in place, with only the guarantees its format provides.
            staged_df, row_count = materialize_with_count(
                self._arranged(df, definition)
            )
            staged_df.write.insertInto(self.name, overwrite=True)
            return row_count

        observed_df, observation = observe_row_count(self._arranged(df, definition))
        with self._next_version(versions, definition) as version:
            observed_df.write.parquet(version.folder)
        return observation.get["rows"]

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        definition = self.definition()
        if bucket_spec := self._buckets_for(keys_df):
            affected_ids = bucket_spec.touched_by(keys_df)
            existing_df = self._rows_in(bucket_spec.only(affected_ids))
            base_spec = bucket_spec.without(affected_ids)
        else:
            existing_df = self.read()
            base_spec = BucketSpec(
                keys_df.columns, self.bucket_count or shuffle_partitions(self.spark)
            )
        merged_df = anti_join_keys(existing_df, keys_df).unionByName(
            fit(df, definition)
        )
        if self._versions():
            self._add_to_buckets(base_spec, merged_df, definition)
        else:
            self.replace(merged_df)

    def recreate(self, df: DataFrame, sort_by: Sequence[str] = ()) -> int:
        versions = self._versions() if self._exists() else self._own_versions()
        if versions is None:
            raise LoadError(
                f"{self.name} was made elsewhere, and dropping it could delete its files"
            )
        definition = TableDefinition(df.schema.toNullable(), tuple(sort_by))
        observed_df, observation = observe_row_count(self._arranged(df, definition))
        with self._next_version(versions, definition) as version:
            observed_df.write.parquet(version.folder)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        return observation.get["rows"]

    def _buckets_for(self, keys_df: DataFrame) -> BucketSpec | None:
        """Return the bucket spec if the table is bucketed and ``keys_df`` has all of its bucket key columns."""
        versions = self._versions()
        bucket_spec = versions and _get_bucket_spec(versions.require_current())
        return (
            bucket_spec
            if bucket_spec and set(bucket_spec.keys) <= set(keys_df.columns)
            else None
        )

    def _rows_in(self, bucket_spec: BucketSpec) -> DataFrame:
        table_df = self.spark.table(self.name)
        path = _data_path(self._versions().require_current(), bucket_spec)
        return (
            self.spark.read.schema(table_df.schema).parquet(path)
            if bucket_spec.parts
            else table_df.limit(0)
        )

    def _add_to_buckets(
        self, bucket_spec: BucketSpec, df: DataFrame, definition: TableDefinition
    ) -> None:
        with self._next_version(self._versions(), definition) as version:
            new_spec = bucket_spec.with_rows(df, version, definition.sort_by)
            version.facts.update(
                buckets=asdict(new_spec),
                builds_on=sorted({name for name, _ in bucket_spec.parts}),
            )

    @contextmanager
    def _next_version(
        self, versions: VersionedFolder, definition: TableDefinition
    ) -> Iterator[Version]:
        with versions.publish() as version:
            version.facts.update(
                schema=definition.schema.jsonValue(), sort_by=definition.sort_by
            )
            yield version
        self._point_at(versions, version)

    def _versions(self) -> VersionedFolder | None:
        """Return the versioned storage of an existing table, or None if the table was created externally."""
        root = self._properties().get(_ROOT)
        return VersionedFolder(self.spark, root) if root else None

    def _own_versions(self) -> VersionedFolder:
        warehouse = self.spark.conf.get("spark.sql.warehouse.dir")
        return VersionedFolder(
            self.spark,
            files.qualify_path(self.spark, self.location or f"{warehouse}/{self.name}"),
        )

    def _exists(self) -> bool:
        """Return whether the table exists, repairing a missing or stale catalog entry from the published version."""
        in_catalog = self.spark.catalog.tableExists(self.name)
        properties = (
            self._properties() if in_catalog else {_ROOT: self._own_versions().location}
        )
        if _ROOT not in properties:
            return True
        versions = VersionedFolder(self.spark, properties[_ROOT])
        version = versions.current()
        if version and version.name != properties.get(_VERSION):
            self._point_at(versions, version)
        return in_catalog or version is not None

    def _point_at(self, versions: VersionedFolder, version: Version) -> None:
        location = _to_sql_literal(_data_path(version, _get_bucket_spec(version)))
        definition = TableDefinition(
            StructType.fromJson(version.facts["schema"]),
            tuple(version.facts["sort_by"]),
        )
        properties = {
            _ROOT: versions.location,
            _VERSION: version.name,
            _REQUIRED: json.dumps(definition.required),
            _SORT_BY: json.dumps(definition.sort_by),
        }
        assignments = ", ".join(
            f"{_to_sql_literal(key)} = {_to_sql_literal(value)}"
            for key, value in properties.items()
        )
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")
            self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({assignments})")
        else:
            self.spark.sql(
                f"CREATE TABLE {self.name} ({definition.schema.toDDL()}) USING parquet"
                f" LOCATION {location} TBLPROPERTIES ({assignments})"
            )

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _arranged(self, df: DataFrame, definition: TableDefinition) -> DataFrame:
        conformed_df = fit(df, definition)
        return (
            repartition_and_sort(conformed_df, definition.sort_by, self.file_count)
            if definition.sort_by
            else conformed_df
        )

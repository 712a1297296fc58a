"""Quarantine storage for rejected rows, so that nothing is dropped silently."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from specyard.errors import DataQualityError
from specyard.storage.scratch import observe_row_count
from specyard.storage.versions import Version, VersionedFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Quarantine:
    """A store of rejected rows, each with a ``reason``, under ``<location>/<step>``.

    Each run of a step publishes its own version, so reruns create no duplicates. Jobs write to the quarantine before
    modifying their target; in ``strict`` mode, any rejected row fails the job at that point.
    """

    spark: SparkSession
    location: str
    strict: bool = False

    def put(self, step: str, rejected_df: DataFrame, **metadata: str) -> int:
        """Write the rows rejected by ``step``, with optional ``metadata``, and return the row count."""
        observed_df, observation = observe_row_count(rejected_df)
        with self._versions(step).publish() as version:
            version.facts.update(metadata)
            observed_df.write.parquet(version.folder)
        row_count = observation.get["rows"]
        if row_count and self.strict:
            raise DataQualityError(
                f"the {step} step set rows aside in {version.folder}",
                self.reasons(step),
            )
        if row_count:
            logger.warning(
                "the %s step set %d rows aside in %s", step, row_count, version.folder
            )
        return row_count

    def version(self, step: str) -> Version:
        """Return the version (directory and metadata) published by the latest run of ``step``."""
        return self._versions(step).require_current()

    def read(self, step: str) -> DataFrame:
        """Read the rows quarantined by the latest run of ``step``."""
        return self.spark.read.parquet(self.version(step).folder)

    def reasons(self, step: str) -> dict[str, int]:
        """Return row counts by ``reason``, a low-cardinality column, for the latest run of ``step``."""
        return dict(self.read(step).groupBy("reason").count().collect())

    def _versions(self, step: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.location}/{step}")

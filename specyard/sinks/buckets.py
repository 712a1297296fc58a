"""Hash bucketing of table files by key, so a merge rewrites only the affected buckets."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specyard.storage import files
from specyard.storage.versions import Version

_BUCKET_COLUMN = "specyard_bucket"


@dataclass(frozen=True)
class BucketSpec:
    keys: Sequence[str]
    count: int
    parts: Sequence[tuple[str, int]] = ()
    """The table's bucket directories, as (version name, bucket ID) pairs."""

    def touched_by(self, df: DataFrame) -> set[int]:
        return {
            bucket_id for (bucket_id,) in df.select(self._bucket()).distinct().collect()
        }

    def only(self, bucket_ids: Collection[int]) -> Self:
        return replace(
            self, parts=[part for part in self.parts if part[1] in bucket_ids]
        )

    def without(self, bucket_ids: Collection[int]) -> Self:
        return replace(
            self, parts=[part for part in self.parts if part[1] not in bucket_ids]
        )

    def with_rows(
        self, df: DataFrame, version: Version, sort_by: Sequence[str]
    ) -> Self:
        """Write ``df`` to ``version`` as additional parts. Spark splits a skewed bucket across several tasks."""
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket()).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *sort_by).write.partitionBy(
            _BUCKET_COLUMN
        ).parquet(version.folder)
        bucket_dirs = (
            name
            for name in files.list_names(df.sparkSession, version.folder)
            if name.startswith(_BUCKET_COLUMN)
        )
        return replace(
            self,
            parts=[
                *self.parts,
                *((version.name, int(name.split("=")[1])) for name in bucket_dirs),
            ],
        )

    def pattern(self, versions_dir: str) -> str:
        """Return a glob pattern that matches exactly the directories in ``parts``."""
        buckets_by_version = {}
        for name, bucket_id in self.parts:
            buckets_by_version.setdefault(name, []).append(str(bucket_id))
        globs = (
            f"{name}/{_BUCKET_COLUMN}={{{','.join(bucket_ids)}}}"
            for name, bucket_ids in buckets_by_version.items()
        )
        return f"{versions_dir}/{{{','.join(globs)}}}"

    def _bucket(self) -> Column:
        # Cast keys to string so that equal int and bigint values hash to the same bucket.
        return F.pmod(
            F.xxhash64(*(F.col(key).cast("string") for key in self.keys)),
            F.lit(self.count),
        )

"""Parquet sinks for micro-batches. Each batch has its own folder, visible once its commit marker is written."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specyard.errors import StageError
from specyard.operators.groups import newest
from specyard.storage import files
from specyard.storage.versions import MARKER

# An upsert table writes a new snapshot once it has this many change folders, regardless of their size.
MAX_CHANGE_FOLDERS = 64

# Compaction fan-in for append-only tables: this many folders at one level are compacted into one at the next.
JOINED_FOLDERS = 64


class _Batch(NamedTuple):
    batch_id: int
    kind: str
    folder: str

    @property
    def span(self) -> int:
        """The number of appended batches in the folder, ending at ``batch_id``."""
        return (
            int(self.kind.removeprefix("last")) if self.kind.startswith("last") else 1
        )


@dataclass(frozen=True)
class _BatchFolders:
    spark: SparkSession
    location: str

    def _batches(self) -> list[_Batch]:
        """Return the committed batches, oldest first."""
        names = (
            marker.split("/")[-2]
            for marker in files.glob(self.spark, f"{self.location}/*/{MARKER}")
        )
        return sorted(
            _Batch(
                int(name.split("-")[0]), name.split("-")[1], f"{self.location}/{name}"
            )
            for name in names
        )

    def _write(self, df: DataFrame, batch_id: int, kind: str) -> str:
        """Write a batch unless an earlier attempt committed it, and return its folder."""
        for marker in files.glob(
            self.spark, f"{self.location}/{batch_id:010d}-{kind}-*/{MARKER}"
        ):
            # The DataFrame must still be evaluated to advance the streaming state to this batch.
            df.write.format("noop").mode("append").save()
            return marker.removesuffix(f"/{MARKER}")
        folder = f"{self.location}/{batch_id:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(folder)
        files.write_text(self.spark, f"{folder}/{MARKER}", "{}")
        return folder

    def _read(self, batches: Sequence[_Batch]) -> DataFrame:
        if not batches:
            raise StageError(f"no batch has been written to {self.location} yet")
        return self.spark.read.parquet(*(batch.folder for batch in batches))


@dataclass(frozen=True)
class AppendOnlyTable(_BatchFolders):
    """A table that appends each micro-batch exactly once."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its rows, read back from storage."""
        span = 1
        while batch_id and batch_id % (span * JOINED_FOLDERS) == 0:
            span *= JOINED_FOLDERS
        if span > 1:
            batches_to_compact = [
                batch
                for batch in self._live()
                if batch_id - span <= batch.batch_id < batch_id
            ]
            self._write(self._read(batches_to_compact), batch_id - 1, f"last{span}")
        return self.spark.read.schema(df.schema).parquet(
            self._write(df, batch_id, "rows")
        )

    def read(self) -> DataFrame:
        return self._read(self._live())

    def superseded(self) -> list[str]:
        """Return the folders that have been compacted into a larger one."""
        return [
            batch.folder for batch in sorted(set(self._batches()) - set(self._live()))
        ]

    def _live(self) -> list[_Batch]:
        """Return the minimal set of folders that covers every batch exactly once, newest first."""
        active_batches = []
        for batch in sorted(
            self._batches(),
            key=lambda batch: (batch.batch_id, batch.span),
            reverse=True,
        ):
            if (
                not active_batches
                or batch.batch_id
                <= active_batches[-1].batch_id - active_batches[-1].span
            ):
                active_batches.append(batch)
        return active_batches


@dataclass(frozen=True)
class UpsertTable(_BatchFolders):
    """A merge-on-read table with one row per ``keys``: the latest by ``order``, then by batch ID.

    To avoid rewriting the whole table for every micro-batch, each batch stores only its changes. Reads merge them
    with the latest snapshot, and a new snapshot is written once the changes reach that snapshot's size. A key is
    deleted when its row no longer satisfies the SQL predicate ``keep``.
    """

    keys: Sequence[str]
    order: Sequence[str] = ()
    keep: str = "true"

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key."""
        changes_df = changes_df.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
        active_batches = self._live(before=batch_id)
        if not active_batches:
            self._write(changes_df.filter(self.keep), batch_id, "snapshot")
        elif self._needs_snapshot(active_batches):
            self._write(
                self._resolved(self._read(active_batches).unionByName(changes_df)),
                batch_id,
                "snapshot",
            )
        else:
            self._write(changes_df, batch_id, "changes")

    def read(
        self, before: float = float("inf"), among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to the batch ID ``before``.

        ``among`` filters rows with a semi join before deduplication, so its columns must be immutable for each key.
        """
        active_batches = self._live(before)
        df = self._read(active_batches)
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        return (self._resolved(df) if len(active_batches) > 1 else df).drop("_batch_id")

    def superseded(self) -> list[str]:
        """Return the folders no longer needed for reads or for replaying the last batch."""
        batches = self._batches()
        required_batches = self._live(before=batches[-1].batch_id) if batches else []
        return [
            batch.folder
            for batch in batches
            if required_batches and batch < required_batches[0]
        ]

    def _live(self, before: float) -> list[_Batch]:
        """Return the latest snapshot and its subsequent change batches, prior to the batch ID ``before``."""
        batches = [batch for batch in self._batches() if batch.batch_id < before]
        return batches[
            max(
                (
                    index
                    for index, batch in enumerate(batches)
                    if batch.kind == "snapshot"
                ),
                default=0,
            ) :
        ]

    def _needs_snapshot(self, active_batches: Sequence[_Batch]) -> bool:
        snapshot_bytes, *change_bytes = (
            files.size_in_bytes(self.spark, batch.folder) for batch in active_batches
        )
        return (
            len(change_bytes) >= MAX_CHANGE_FOLDERS
            or sum(change_bytes) >= snapshot_bytes
        )

    def _resolved(self, df: DataFrame) -> DataFrame:
        return newest(df, self.keys, [*self.order, "_batch_id"]).filter(self.keep)

"""Versioned outputs that each run replaces atomically, so readers never see a partial write."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from specyard.errors import StageError
from specyard.storage import files

MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Version:
    """One run's output folder and the metadata (counts, a schema) stored in its commit marker."""

    folder: str
    facts: dict[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.folder.rsplit("/", 1)[1]


@dataclass(frozen=True)
class VersionedFolder:
    """A location whose current version is the latest folder under ``<location>/versions`` with a commit marker.

    Each run writes to its own folder and adds the marker last, so an interrupted run leaves the current version
    unchanged. This class never deletes anything: :meth:`superseded` lists what a retention policy may remove.
    """

    spark: SparkSession
    location: str

    @property
    def _root(self) -> str:
        return f"{self.location}/versions"

    def claim(self) -> None:
        """Mark the location as versioned, so that it is treated as incomplete until a version is published."""
        files.make_folder(self.spark, self._root)

    def is_claimed(self) -> bool:
        return files.exists(self.spark, self._root)

    def current(self) -> Version | None:
        """Return the latest published version, if any. Uncommitted versions are skipped; read errors are raised."""
        for name in reversed(files.list_names(self.spark, self._root)):
            marker = f"{self._root}/{name}/{MARKER}"
            if files.exists(self.spark, marker):
                try:
                    return Version(
                        f"{self._root}/{name}",
                        json.loads(files.read_text(self.spark, marker)),
                    )
                except ValueError as error:
                    raise StageError(f"the marker {marker} is damaged") from error
        return None

    def require_current(self) -> Version:
        version = self.current()
        if version is None:
            raise StageError(f"nothing complete has been published at {self.location}")
        return version

    def superseded(self) -> list[str]:
        """Return the folders older than the current version, except those listed in its ``builds_on`` metadata."""
        version = self.current()
        names = files.list_names(self.spark, self._root) if version else []
        older_names = (name for name in names if name < version.name)
        return [
            f"{self._root}/{name}"
            for name in older_names
            if name not in version.facts.get("builds_on", ())
        ]

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the context exits without an error."""
        names = files.list_names(self.spark, self._root)
        version_number = int(names[-1].split("-")[0]) + 1 if names else 1
        version = Version(f"{self._root}/{version_number:08d}-{uuid.uuid4().hex[:8]}")
        self.claim()
        yield version
        files.write_text(
            self.spark, f"{version.folder}/{MARKER}", json.dumps(version.facts)
        )

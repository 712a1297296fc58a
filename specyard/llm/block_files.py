"""Binary files that executors read and write in blocks, with a manifest of the committed blocks.

Each file is written to a hidden temporary path and then renamed to include its checksum, so retried tasks leave no
duplicates and failed tasks expose no partial files. The manifest is a Parquet table committed by Spark and is the only
source of truth for readers. The folder must be accessible to Spark and Arrow: HDFS, S3, GCS, Azure or a shared mount.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specyard.errors import StageError
from specyard.session import shuffle_partitions
from specyard.storage import files

FILE_BYTES = 2**30
BLOCK_SCHEMA = "file string, offset bigint, length bigint"


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Distribute blocks across all shuffle partitions, since each row is tiny but represents a large read."""
    return blocks.repartition(
        shuffle_partitions(blocks.sparkSession), F.xxhash64("file", "offset")
    )


class BlockStore:
    """Stores files in ``<folder>/data`` and block metadata in ``<folder>/manifest``. Safe to use in task closures."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = files.qualify_path(spark, folder)

    def create(self, spark: SparkSession) -> None:
        if files.exists(spark, f"{self._folder}/manifest"):
            raise StageError(
                f"{self._folder} has been written to before; choose a new folder"
            )
        files.make_folder(spark, f"{self._folder}/data")

    def commit(self, manifest: DataFrame) -> None:
        manifest.write.parquet(f"{self._folder}/manifest")

    def manifest(self, spark: SparkSession) -> DataFrame:
        if not files.exists(spark, f"{self._folder}/manifest/_SUCCESS"):
            raise StageError(f"nothing complete has been written to {self._folder}")
        return spark.read.parquet(f"{self._folder}/manifest")

    def blocks_to_read(self, spark: SparkSession) -> DataFrame:
        return repartition_blocks(self.manifest(spark))

    def write(
        self,
        blocks: Iterator[tuple[bytes, dict[str, Any]]],
        suffix: str,
        header: bytes = b"",
        file_bytes: int = FILE_BYTES,
    ) -> Iterator[dict[str, Any]]:
        """Write blocks to files that start with ``header`` and yield a manifest row per block. Must run in a task."""
        file_system, folder = self._data()
        for file_index, first_block in enumerate(blocks):
            temp_path, checksum, manifest_rows = (
                f"{folder}/.{uuid.uuid4().hex}",
                xxhash.xxh3_64(header),
                [],
            )
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                bytes_written = stream.write(header)
                for data, metadata in chain([first_block], blocks):
                    manifest_rows.append(
                        {"offset": bytes_written, "length": len(data), **metadata}
                    )
                    checksum.update(data)
                    bytes_written += stream.write(data)
                    if bytes_written >= file_bytes:
                        break
            file_name = f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}-{checksum.hexdigest()}{suffix}"
            file_system.move(temp_path, f"{folder}/{file_name}")
            yield from ({"file": file_name, **row} for row in manifest_rows)

    def open(self, file_name: str) -> pa.NativeFile:
        """Open a file listed in the manifest for random-access reads."""
        file_system, folder = self._data()
        return file_system.open_input_file(f"{folder}/{file_name}")

    def _data(self) -> tuple[FileSystem, str]:
        scheme, _, path = self._folder.partition(":")
        return FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}/data"
        )

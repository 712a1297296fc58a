"""Helpers for listings and small control files on any Spark-accessible file system. Not used for table data."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so that catalogs and file readers resolve it to the same location."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_input_files_df(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file, reusing Spark's file listing. No paths are transferred to Python."""
    spark = df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def iter_input_files(df: DataFrame) -> Iterator[str]:
    """Iterate over input file paths. Each is fetched lazily from the JVM, so stopping early skips the rest."""
    return map(unquote, df._jdf.inputFiles())


def count_row_groups(spark: SparkSession, parquet_file: str) -> int:
    """Return the number of row groups (independently readable splits) in a Parquet file."""
    _, hadoop_path = _resolve(spark, parquet_file)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getBlocks()
        .size()
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {folder}")


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent``. Only that folder is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named folder under ``parent``. Only that folder is deleted when the context exits."""
    folder = make_temp_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve(spark, folder)
        file_system.delete(hadoop_path, True)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by writing a temporary file and renaming it."""
    file_system, final_path = _resolve(spark, path)
    temp_path = final_path.suffix(".draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, final_path):
        raise OSError(f"cannot create the file {path}")

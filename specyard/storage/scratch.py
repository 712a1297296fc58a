"""Scratch space in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from specyard.errors import ConfigurationError
from specyard.session import is_local_mode
from specyard.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, fall back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        files.make_temp_folder(spark, tempfile.gettempdir(), "specyard")
    )
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return files.make_temp_folder(spark, get_checkpoint_folder(spark), prefix)


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row count observation to ``df``. After a write, the count is in ``observation.get["rows"]``."""
    observation = Observation()
    return df.observe(observation, F.expr("count(1) AS rows")), observation


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the number of rows written."""
    observed_df, observation = observe_row_count(df)
    return materialize(observed_df), observation.get["rows"]


def materialize_with_sum(df: DataFrame, value_expr: str) -> tuple[DataFrame, float]:
    """Like :func:`materialize`, but also return the sum of the SQL expression ``value_expr`` over the rows written."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(f"coalesce(sum({value_expr}), 0) AS total"))
    )
    return materialized_df, observation.get["total"]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet on shared storage and reading it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size statistics, so
    a join broadcasts the result only if it is below ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides
    are reshuffled, which lets Spark's skew join optimization split a hot key.
    """
    return _round_trip_parquet(df, make_scratch_folder(df.sparkSession, "rows"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits. Intended for large intermediates."""
    spark = df.sparkSession
    with files.temporary_folder(spark, get_checkpoint_folder(spark), "rows") as folder:
        yield _round_trip_parquet(df, folder)


def _round_trip_parquet(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/data")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/data")

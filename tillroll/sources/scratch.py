"""Working storage that outlives executors: the shared folder named by `spark.checkpoint.dir`."""

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.filesystem import StoragePath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    If the setting is unset, a local session gets a folder that lasts as long as the process. A
    cluster must name one, because a machine-local folder would be out of reach of the executors.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or _temporary_folder())
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def compact(df: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """Materialize `df` and coalesce by row count to avoid tiny partitions. Assumes narrow rows."""
    materialized_df = materialize(df)
    return materialized_df.coalesce(
        max(1, math.ceil(materialized_df.count() / rows_per_partition))
    )


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet, for large results whose readers benefit from column pruning."""
    return _write_and_reload(df, new_folder(df.sparkSession, prefix))


@contextmanager
def staged(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Stage `df` as Parquet for the duration of a `with` block, then delete the files."""
    path = new_folder(df.sparkSession, prefix)
    try:
        yield _write_and_reload(df, path)
    finally:
        StoragePath(df.sparkSession, path).remove()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillroll-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir

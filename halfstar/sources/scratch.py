"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor, and tells the optimizer its true size. Each
application writes below a new folder of its own, which goes when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_app_scratch_dirs: dict[str, str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="halfstar-")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _get_local_temp_dir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
    )


def _get_app_scratch_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _app_scratch_dirs:
        app_dir = f"{shared_dir}/halfstar-{uuid.uuid4().hex}"
        fs, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _app_scratch_dirs[shared_dir] = app_dir
    return _app_scratch_dirs[shared_dir]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{_scope_dir.get() or _get_app_scratch_dir(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back, using ``spark`` if given or its own session otherwise."""
    return _write_and_read(
        df, new_scratch_path(df.sparkSession), spark or df.sparkSession
    )


def _write_and_read(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class RollingCheckpoint:
    """Truncates lineage in an iterative algorithm, keeping only the latest checkpoint on disk."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_path: str | None = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Materialize ``state_df``. The DataFrame returned by the previous call can no longer be read."""
        previous_path, self._own_path = self._own_path, new_scratch_path(self._spark)
        checkpointed_df = _write_and_read(state_df, self._own_path, self._spark)
        if previous_path:
            fs, hadoop_path = files.resolve_hadoop_path(self._spark, previous_path)
            fs.delete(hadoop_path, True)
        return checkpointed_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in the block so they do not accumulate in long-running jobs.

    Any data needed afterwards must be written elsewhere before the block exits.
    """
    scope_path = new_scratch_path(spark)
    token = _scope_dir.set(scope_path)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, scope_path)
        fs.delete(hadoop_path, True)

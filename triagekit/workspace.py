"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from triagekit.files import HadoopDirectory

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder that
    lasts as long as the Python process.
    """
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return f"file://{_get_local_temp_dir().name}"


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage."""
    return (
        f"{_scratch_dir.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths generated in this context under a new directory, and delete it on exit.

    Scratch data written outside this context is kept, because a returned DataFrame may still read it.
    """
    checkpoint_dir = HadoopDirectory(spark, get_checkpoint_dir(spark))
    with checkpoint_dir.staging() as staging_name:
        token = _scratch_dir.set(checkpoint_dir.child(staging_name))
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once by writing it to shared scratch storage and reading it back.

    Unlike a cache, the result survives executor loss, truncates the lineage and has a known size.
    """
    return write_and_reread(df, generate_scratch_path(df.sparkSession, prefix))


def write_and_reread(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as Parquet to ``location``, which must not exist yet, and read it back."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="triagekit-", ignore_cleanup_errors=True)

"""Durable storage for intermediate results, in a directory shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Directories created by ``stage`` within the innermost ``scratch_space``.
_scratch_dirs: ContextVar[list[str]] = ContextVar("scratch")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stayspark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, keep: bool = False) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    This is slower to write than ``checkpoint``, but allows column pruning and lets the optimizer
    plan joins from the actual size instead of an estimate. If ``keep`` is true, the files are not
    deleted when the enclosing ``scratch_space`` exits.
    """
    path = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(path)
    if not keep:
        _scratch_dirs.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in this block on exit. Results must be written out before then.

    Directories created by other threads or jobs are not affected.
    """
    staged_dirs: list[str] = []
    token = _scratch_dirs.set(staged_dirs)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), staged_dirs):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

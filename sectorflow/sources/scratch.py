"""Working data in the folder that all executors share, named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sectorflow.errors import SectorflowError
from sectorflow.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise SectorflowError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sectorflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/sectorflow/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet under the checkpoint directory and read it back.

    The copy survives executor loss, truncates the lineage, and allows column pruning and row
    group skipping downstream. It is kept until the enclosing ``expiring_steps``, if any, exits.
    """
    spark = rows.sparkSession
    scope_dir = _step_folder.get()
    path = (
        f"{scope_dir}/step-{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, "step")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def temporary_step_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the checkpoint directory."""
    return files.draft_folder(spark, f"{get_checkpoint_dir(spark)}/sectorflow")


@contextmanager
def expiring_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that ``materialize`` wrote within this block on this thread.

    Write or collect results inside the block, since lazy DataFrames may still depend on that data.
    """
    with temporary_step_folder(spark) as scope_dir:
        token = _step_folder.set(scope_dir)
        try:
            yield
        finally:
            _step_folder.reset(token)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse in the block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

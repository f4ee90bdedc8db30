"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hirelake.sources.files import resolve_hadoop_path

_scoped_folders: ContextVar[list[str]] = ContextVar("own_steps")
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint directory is set so that MLlib can truncate lineage while iterating."""
    root = _checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, grouped by application for cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{_checkpoint_root(spark).rstrip('/')}/hirelake-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet on shared storage and read it back.

    This truncates lineage in branching or iterative plans. Unlike a cache it survives executor
    loss, and unlike a checkpoint it allows downstream column pruning and gives the optimizer
    accurate size statistics. The result is bound to ``spark``, by default the session of ``df``.
    """
    spark = spark or df.sparkSession
    folder = scratch_folder(spark, "step")
    df.write.parquet(folder)
    _scoped_folders.get([]).append(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read afterwards."""
    for df in dfs:
        _delete_folder(df.sparkSession, _materialized_folders.pop(df))


def _delete_folder(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_path)
    fs.delete(hadoop_path, True)


@contextmanager
def materialization_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that ``materialize`` created within the block.

    Intended for jobs that commit their results, so long-running streams do not leak scratch files.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            _delete_folder(spark, folder)

"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import DataFrame, SparkSession

from salesvane.sources.folders import resolve_hadoop_path

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_RUN_ID = uuid.uuid4().hex

_materialized_dfs: WeakSet[DataFrame] = WeakSet()
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Paths staged so far by the innermost active ``self_contained`` step.
_step_staged_paths: ContextVar[list[str]] = ContextVar("staged_by_step")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesvane-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    run_dir = f"{get_shared_dir(spark)}/run-{_RUN_ID}"
    fs, hadoop_path = resolve_hadoop_path(spark, run_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table and return a scan of that table.

    Use this for results that a lazy plan reads more than once. The table survives executor loss
    and gives Spark accurate size statistics for broadcast join decisions. It is deleted when the
    application exits. Staging an already materialized DataFrame is a no-op.
    """
    if df in _materialized_dfs:
        return df
    spark = df.sparkSession
    path = make_temp_path(spark, "staged")
    df.write.parquet(path)
    _step_staged_paths.get([]).append(path)
    staged_df = mark_materialized(spark.read.schema(df.schema).parquet(path))
    _staged_paths[staged_df] = path
    return staged_df


def drop_staged(staged_df: DataFrame) -> None:
    """Delete a table written by ``stage`` once it has no readers. Other DataFrames are ignored."""
    if staged_df in _staged_paths:
        _delete_staged_path(staged_df.sparkSession, _staged_paths.pop(staged_df))


def _delete_staged_path(spark: SparkSession, staged_path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, staged_path)
    fs.delete(hadoop_path, True)


def self_contained(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to stage its result and delete its intermediate files.

    Staging truncates the lineage, so the step's staged tables and shuffle files are safe to delete.
    """

    @functools.wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark, intermediate_paths = df.sparkSession, []
        with _eager_shuffle_cleanup(spark):
            token = _step_staged_paths.set(intermediate_paths)
            try:
                result_df = step(df, *args, **kwargs)
            finally:
                _step_staged_paths.reset(token)
            result_df = stage(result_df.select("*"))
        for path in intermediate_paths:
            _delete_staged_path(spark, path)
        return result_df

    return wrapper


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, True)
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, False)


def mark_materialized(df: DataFrame) -> DataFrame:
    """Mark ``df`` as materialized (essentially a table scan) so that ``stage`` does not copy it."""
    _materialized_dfs.add(df)
    return df


@contextmanager
def cached(df: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a block, such as a micro-batch or a model fit.

    Lineage is preserved, so executor loss only triggers recomputation. The cache is released on
    exit. With ``eager=False``, the block's first action populates the cache, saving one pass over
    the data. That action should scan ``df`` only once.
    """
    df.persist()
    try:
        if eager:
            df.count()
        yield df
    finally:
        df.unpersist()

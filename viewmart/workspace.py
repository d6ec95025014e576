"""Manage scratch space on storage that is accessible to all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. This truncates their lineage, protects
them from executor loss, and gives the optimizer accurate size statistics for choosing a join strategy. The
checkpoint directory is optional only in local mode, which falls back to a temporary directory.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from viewmart.sources.filesystem import Folder

_OWN_FOLDER_NAME = f"viewmart-{uuid.uuid4().hex}"

_step_names: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_steps: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary", default=None
)


@cache
def _local_scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="viewmart-")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_scratch_folder()


class _ScratchFolder(Folder):
    """This process's randomly named scratch directory, or one of its subdirectories."""

    def __init__(self, spark: SparkSession, child: str = ""):
        super().__init__(spark, f"{shared_folder(spark)}/{_OWN_FOLDER_NAME}/{child}")

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)


def _unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique scratch path."""
    return _ScratchFolder(spark, _unique_name(label)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, to avoid recomputing results that are reused or fed to a loop."""
    spark = rows.sparkSession
    name = _unique_name("step")
    path = _ScratchFolder(spark, name).path
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _step_names[materialized_df] = name
    if (intermediates := _temporary_steps.get()) is not None:
        intermediates.append(materialized_df)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the named aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results, which must no longer be in use. Other DataFrames are ignored."""
    for df in dfs:
        if name := _step_names.pop(df, None):
            _ScratchFolder(df.sparkSession, name).remove()


@contextmanager
def _track_intermediates(made: list[DataFrame] | None) -> Iterator[None]:
    token = _temporary_steps.set(made)
    try:
        yield
    finally:
        _temporary_steps.reset(token)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Track the intermediate results materialized in the block and delete them on exit."""
    intermediates: list[DataFrame] = []
    try:
        with _track_intermediates(intermediates):
            yield
    finally:
        delete_materialized(*intermediates)


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate results it created."""
    outer_intermediates = _temporary_steps.get()
    with temporary_steps():
        result_df = compute()
        with _track_intermediates(outer_intermediates):
            return materialize(result_df)


def release(spark: SparkSession) -> None:
    """Delete all scratch data written by this process. DataFrames that read it can no longer be used."""
    _ScratchFolder(spark).remove()

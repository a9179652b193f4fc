"""Staging of intermediate results on shared storage, so they survive executor loss."""

import contextlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cardmart.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], str] = {}
_current_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)
_held: ContextVar[list[DataFrame] | None] = ContextVar("held_in_memory", default=None)

State = TypeVar("State")


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the scratch directory and read it back, using ``spark`` if given.

    This truncates lineage and lets several consumers share one computation. Unlike
    ``checkpoint()``, it gives accurate size statistics for join planning and allows column pruning.
    """
    if (cached_dfs := _held.get()) is not None:
        cached_dfs.append(df.persist(StorageLevel.MEMORY_ONLY))
        return df.toDF(*df.columns)
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted with the enclosing ``scoped`` block or on application exit."""
    return str((_current_scope.get() or _application_area(spark)) / uuid.uuid4().hex)


@contextlib.contextmanager
def scoped(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in this context on exit, so it does not accumulate during long runs."""
    with _application_area(spark).temporary_child() as folder, _staging_scope(folder):
        yield


@contextlib.contextmanager
def iterations(spark: SparkSession) -> Iterator[Callable[..., State]]:
    """Yield a function that runs one step of an iterative job: ``run_step(step, *args)``.

    Data staged by a step is deleted as soon as the next step finishes, or when the context
    exits.
    """
    with contextlib.ExitStack() as cleanup_stack:

        def run_step(step: Callable[..., State], *args) -> State:
            with cleanup_stack.pop_all():
                folder = cleanup_stack.enter_context(
                    _application_area(spark).temporary_child()
                )
                with _staging_scope(folder):
                    return step(*args)

        yield run_step


@contextlib.contextmanager
def in_memory() -> Iterator[None]:
    """Make ``stage`` cache in memory in this context, for data that must not be written to disk.

    Partitions that do not fit in memory or are lost with an executor are recomputed.
    """
    token = _held.set(cached_dfs := [])
    try:
        yield
    finally:
        _held.reset(token)
        for df in reversed(cached_dfs):
            df.unpersist()


@contextlib.contextmanager
def _staging_scope(folder: Location) -> Iterator[None]:
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)


def _application_area(spark: SparkSession) -> Location:
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if shared_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.gettempdir()
    cache_key = (context.applicationId, shared_dir)
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = str(
            Location(spark, shared_dir).child_until_exit("cardmart")
        )
    return Location(spark, _scratch_roots[cache_key])

"""Test helpers for inspecting Spark query plans and stage metrics."""

import contextlib
import io
from collections.abc import Iterator
from unittest import mock

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def get_plan_text(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_plan_text(df).partition("== Initial Plan ==")[0]


@contextlib.contextmanager
def plans_written(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the plan of every DataFrame written inside the block, including staged ones."""
    df_class, plans = type(spark.range(0)), []
    real_write = df_class.write.fget

    def capture_write(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return real_write(df)

    with mock.patch.object(df_class, "write", property(capture_write)):
        yield plans


@contextlib.contextmanager
def rows_moved(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict filled on exit with the ``read``, ``shuffled`` and ``wrote`` row counts.

    These total the file input, shuffle write and output records of the stages run in the block.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    totals = {}

    def run_marker_stage() -> int:
        return (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .sum()
        )

    start_stage_id = run_marker_stage()
    yield totals
    stage_ids = range(start_stage_id + 1, run_marker_stage())
    jvm_context.listenerBus().waitUntilEmpty()
    # Skipped stages may already have been evicted from Spark's status store.
    retained_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    stages = map(jvm_context.statusStore().lastStageAttempt, retained_ids)
    counts = [
        (stage.inputRecords(), stage.shuffleWriteRecords(), stage.outputRecords())
        for stage in stages
    ]
    totals.update(zip(("read", "shuffled", "wrote"), map(sum, zip(*counts))))

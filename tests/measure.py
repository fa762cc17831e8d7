"""Helpers for capturing Spark stage I/O metrics."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class ScanStage(NamedTuple):
    """Input row count and task count of a stage that scanned files."""

    rows: int
    tasks: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the stages run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        # Skipped stages may already have been evicted from the status store.
        with suppress(Py4JJavaError):
            stages.append(jvm_context.statusStore().lastStageAttempt(stage_id))


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[ScanStage]]:
    """Yield a list that is populated on exit with the stages inside the block that read rows from files."""
    scans = []
    with recorded_stages(spark) as stages:
        yield scans
    scans.extend(
        ScanStage(stage.inputRecords(), stage.numTasks())
        for stage in stages
        if stage.inputRecords()
    )

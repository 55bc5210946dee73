"""Helpers for measuring shuffle volume from the stage metrics in Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tests.building import MIDNIGHT_EPOCH_SECONDS


@dataclass
class ShuffleMetrics:
    rows: int = 0
    bytes: int = 0
    most_in_a_task: int = 0


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics for the jobs run inside the block. They are populated on exit."""
    last_job_id = max(_get_jobs_by_id(spark), default=-1)
    metrics = ShuffleMetrics()
    yield metrics
    store = spark.sparkContext._jsc.sc().statusStore()
    jobs = [
        job for job_id, job in _get_jobs_by_id(spark).items() if job_id > last_job_id
    ]
    for stage_id in {
        stage_id for job in jobs for stage_id in _get_stage_ids(spark, job)
    }:
        stage = store.lastStageAttempt(stage_id)
        metrics.rows += stage.shuffleWriteRecords()
        metrics.bytes += stage.shuffleWriteBytes()
        tasks = store.taskList(
            stage_id, stage.attemptId(), stage.numTasks() or 1
        ).iterator()
        while tasks.hasNext():
            if (task_metrics := tasks.next().taskMetrics()).isDefined():
                records_read = task_metrics.get().shuffleReadMetrics().recordsRead()
                metrics.most_in_a_task = max(metrics.most_in_a_task, records_read)


def _get_jobs_by_id(spark: SparkSession) -> dict[int, JavaObject]:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    jobs = context.statusStore().jobsList(None).iterator()
    jobs_by_id = {}
    while jobs.hasNext():
        job = jobs.next()
        jobs_by_id[job.jobId()] = job
    return jobs_by_id


def _get_stage_ids(spark: SparkSession, job: JavaObject) -> set[int]:
    """Return the IDs of the job's stages that are still in the status store.

    A long session evicts skipped stages first, regardless of age. Only those may be missing.
    """
    stage_ids = set(map(int, job.stageIds().mkString(" ").split()))
    retained_ids = set(
        filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    )
    assert (
        len(stage_ids - retained_ids) <= job.numSkippedStages()
    ), "a stage that ran has no statistics"
    return retained_ids


def make_minute_bursts(n_devices: int, n_minutes: int) -> list[tuple]:
    """Build one 5-watt reading per device per second, arriving in one burst per minute."""
    keys = (
        (second, device_index)
        for second in range(60 * n_minutes)
        for device_index in range(n_devices)
    )
    return [
        (
            seq,
            f"meter{device_index}",
            60_000 * (second // 60),
            1,
            5.0,
            MIDNIGHT_EPOCH_SECONDS + second,
            None,
        )
        for seq, (second, device_index) in enumerate(keys)
    ]

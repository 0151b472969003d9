"""Fault injection that simulates executor loss by invalidating shuffle output."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Event, Thread
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession

from martwright.session import settings
from tests.support.spark import MANY_PARTITIONS_CONF

FAILURE_INTERVAL_SECONDS = 0.3


@contextmanager
def losing_shuffle_output(spark):
    """Repeatedly invalidate all completed map output, with exponential backoff."""
    scheduler = spark._jsc.sc().dagScheduler()
    host = spark._jsc.sc().env().blockManager().blockManagerId().host()
    stop_event = Event()

    def inject_failures():
        interval = FAILURE_INTERVAL_SECONDS
        while not stop_event.wait(interval := interval * 1.1):
            scheduler.workerRemoved("worker", host, "A loss made up for the test")

    injector_thread = Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


def has_retried_stage(spark, job_group):
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    )
    return any(stage and stage.currentAttemptId for stage in stages)


def run_with_injected_failures(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> Iterator[list[dict]]:
    """Rerun a job, yielding each run's rows, until an injected failure causes a stage retry."""
    job_group = uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        for _ in range(20):
            with settings(spark, MANY_PARTITIONS_CONF), losing_shuffle_output(spark):
                rows = job().toArrow().to_pylist()
            yield rows
            if has_retried_stage(spark, job_group):
                return
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    pytest.fail("No loss ever hit output that was still needed")

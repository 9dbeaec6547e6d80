"""Simulated cluster failures for recovery tests."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event


@contextmanager
def losing_shuffles(spark):
    """Simulate executor loss by dropping all shuffle output once during each job in the block.

    This forces Spark to recompute the upstream stages. Asserts on exit that a stage was retried.
    """
    scala_sc = spark._jsc.sc()
    stop_event = Event()
    seen_jobs = set()
    status_tracker = spark.sparkContext.statusTracker()
    output_tracker = scala_sc.env().mapOutputTracker()

    def drop_shuffle_output():
        while not stop_event.wait(0.005):
            if new_jobs := set(status_tracker.getActiveJobsIds()) - seen_jobs:
                seen_jobs.update(new_jobs)
                output_tracker.removeOutputsOnExecutor(scala_sc.env().executorId())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stage_ids = (
        stage_id
        for job in filter(None, map(status_tracker.getJobInfo, seen_jobs))
        for stage_id in job.stageIds
    )
    assert any(
        stage.currentAttemptId
        for stage in filter(None, map(status_tracker.getStageInfo, stage_ids))
    )

"""Fault injection helpers that simulate executor loss in a local Spark session."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tests.comparing import assert_rows_equal

POLL_SECONDS = 0.002
MAX_TRIALS = 10


@contextmanager
def losing_shuffle_output(spark: SparkSession, every: int) -> Iterator[set[int]]:
    """Unregister all shuffle output at the start of every Nth stage (N = `every`), and yield the stage IDs seen.

    A stage only counts if its ID is the highest so far, so stage retries do not trigger further losses.
    """
    sc = spark.sparkContext
    stage_ids = set()
    stop_event = Event()
    map_output_tracker = sc._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def inject_faults() -> None:
        while not stop_event.wait(POLL_SECONDS):
            latest_stage_id = max(sc.statusTracker().getActiveStageIds(), default=-1)
            if latest_stage_id > max(stage_ids, default=-1):
                stage_ids.add(latest_stage_id)
                if len(stage_ids) % every == 0:
                    map_output_tracker.removeOutputsOnExecutor(
                        sc.getConf().get("spark.executor.id")
                    )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield stage_ids
        finally:
            stop_event.set()
        future.result()


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame], every: int = 3
) -> None:
    """Assert that a job returns the same rows when stages fail due to lost shuffle output.

    A loss can occur too late to affect any task, so the job is rerun until a stage is actually retried.
    """
    expected = job().collect()
    assert expected
    for _ in range(MAX_TRIALS):
        with losing_shuffle_output(spark, every) as stage_ids:
            assert_rows_equal(job(), expected)
        stage_infos = map(
            spark.sparkContext.statusTracker().getStageInfo,
            range(min(stage_ids), max(stage_ids) + 1),
        )
        if any(stage and stage.currentAttemptId for stage in stage_infos):
            return
    raise AssertionError("no stage was hit by a loss")

"""Test helpers for counting Spark jobs, tasks and rows read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def assert_max_jobs(spark: SparkSession, most: int) -> Iterator[None]:
    """Assert that the block triggers at least one Spark job and no more than ``most``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) <= most


@contextmanager
def capture_stage_task_counts(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated with each stage's task count when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        task_counts += [
            stage.numTasks for stage in map(tracker.getStageInfo, job.stageIds) if stage
        ]


def counted(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Wrap ``df`` so that every row read increments the ``rows_read`` accumulator."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)

"""Measure rows read and shuffled using Spark stage metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with the block's ``rows_read`` and ``rows_shuffled`` on exit."""
    scala_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = scala_context.dagScheduler().nextJobId()
    yield metrics
    scala_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, scala_context.dagScheduler().nextJobId()),
    )
    for stage in map(
        scala_context.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )

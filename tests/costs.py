"""Machine-independent cost metrics for the Spark jobs that a test runs."""

from collections import Counter
from contextlib import contextmanager
from uuid import uuid4


@contextmanager
def shuffled(spark):
    """Yield a counter that is populated with shuffle write `rows` and `bytes` on block exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Skipped stages may already have been evicted from Spark's status store.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )

"""Helper for capturing the Spark stage metrics of a block of code."""

import uuid
from contextlib import contextmanager


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the metrics of each stage that ran in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages.extend(
        status_store.lastStageAttempt(stage)
        for stage in sorted(stage_ids)
        if tracker.getStageInfo(stage)
    )

"""Helpers for collecting Spark stage and shuffle metrics."""

import uuid


def collect_stage_metrics(spark, job) -> list:
    """Run `job` with automatic broadcast joins disabled and return the metrics for each stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffled_rows(spark, job) -> int:
    """Run `job` and return the total number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, job)
    )


def measure_max_shuffle_bytes(spark, job) -> int:
    """Run `job` and return the largest shuffle write of any stage, in bytes."""
    return max(stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, job))

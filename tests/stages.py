"""Helpers for collecting the stage metrics of a Spark action."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the metrics for each of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_group = f"measured-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        jvm_context.clearJobGroup()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows an action reads from files, including repeated scans."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))

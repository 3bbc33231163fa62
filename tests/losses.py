"""Helpers for simulating executor loss in a local Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from marginscope.sources import scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_with_shuffle_loss(
    spark: SparkSession, check: Callable[[], None], min_retried_stages: int = 2
) -> bool:
    """Run ``check``, simulating the loss of each staged table's shuffle files between shuffle write and read.

    Return whether at least ``min_retried_stages`` stages were actually retried after a fetch failure.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    original_write = scratch._write_and_read
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with patch.object(
            scratch,
            "_write_and_read",
            lambda df, *args: original_write(_simulate_shuffle_loss(df), *args),
        ):
            check()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return (
        sum(
            stage.currentAttemptId > 0
            for stage in filter(None, map(tracker.getStageInfo, stage_ids))
        )
        >= min_retried_stages
    )


def _simulate_shuffle_loss(df: DataFrame) -> DataFrame:
    """Run all but the final stage and return an equivalent DataFrame whose shuffle output is on a lost executor."""
    spark = df.sparkSession
    spark_env = spark.sparkContext._jsc.sc().env()
    shuffle_statuses = spark_env.mapOutputTracker().shuffleStatuses()
    existing_shuffle_ids = set(shuffle_statuses.keys().mkString(" ").split())
    # Disable shuffle cleanup: if Spark deleted the output itself, it would know it is gone and never try to fetch it.
    original_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
    try:
        # Adaptive query execution has to run every map stage before it can plan the final stage.
        final_stage_rdd = df._jdf.rdd()
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_cleanup)

    # Spark marks an executor as lost after a fetch failure, so use a fake ID instead of the session's only executor.
    local_id = spark_env.blockManager().blockManagerId()
    block_manager_id_cls = getattr(
        spark._jvm, "org.apache.spark.storage.BlockManagerId"
    )
    lost_id = block_manager_id_cls.apply(
        f"lost-{uuid.uuid4().hex}",
        local_id.host(),
        local_id.port(),
        local_id.topologyInfo(),
    )
    for shuffle_id in (
        set(shuffle_statuses.keys().mkString(" ").split()) - existing_shuffle_ids
    ):
        if (shuffle_status := shuffle_statuses.get(int(shuffle_id))).isDefined():
            for map_status in filter(None, shuffle_status.get().mapStatuses()):
                map_status.updateLocation(lost_id)
    return DataFrame(
        spark._jsparkSession.createDataFrame(final_stage_rdd, df._jdf.schema()), spark
    )

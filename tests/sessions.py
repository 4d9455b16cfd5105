"""Helpers to create isolated sessions on the shared SparkContext and inject shuffle failures."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import SparkSession

from eventstate.settings import BROADCAST_ROWS, MIN_SLICE_ROWS, PUSHDOWN_KEYS, TASK_ROWS

# Force large-scale query plans (slicing, salting and shuffle joins) on small test tables.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_ROWS.name: 0,
    PUSHDOWN_KEYS.name: 0,
    MIN_SLICE_ROWS.name: 1,
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
# Make a few hundred rows far exceed the target size of the session's shuffle partitions.
SMALL_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    "spark.sql.shuffle.partitions": 2,
    TASK_ROWS.name: 100,
}


def session_with(spark: SparkSession, conf: dict[str, object]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def run_with_shuffle_loss(spark, action):
    """Run ``action``, unregistering all shuffle output once as each Spark job starts.

    Return the action's result and whether any stage was retried.
    """
    sc = spark.sparkContext
    status_tracker = sc.statusTracker()
    output_tracker = sc._jsc.sc().env().mapOutputTracker()
    seen_job_ids, stage_ids = set(), set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not wait([future], timeout=0.005).done:
            for job_id in set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.add(job_id)
                stage_ids.update(status_tracker.getJobInfo(job_id).stageIds)
                output_tracker.removeOutputsOnExecutor(
                    sc.getConf().get("spark.executor.id")
                )
    stage_infos = (status_tracker.getStageInfo(stage_id) for stage_id in stage_ids)
    return future.result(), any(info and info.currentAttemptId for info in stage_infos)

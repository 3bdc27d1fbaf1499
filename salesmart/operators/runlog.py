"""Run health from the step attempt log: audit records, failures, stops, summaries.

Every report is an aggregate per run, step or entry point. Per-run collections
(the step -> status map) hold one entry per step of a run, a fixed, small list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_AUDIT_COLUMNS = [
    "run_id",
    "batch_id",
    "entry_point",
    "started_at",
    "finished_at",
    "duration_seconds",
    "retries",
    "failed_tasks",
    "task_status",
    "status",
    "quality_status",
    "error_message",
]
QUALITY_STEP = "quality_check"


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds between two timestamps, as decimal(38,6)."""
    return ((F.unix_micros(end) - F.unix_micros(start)).cast("decimal(38,0)") / 1_000_000).cast("decimal(38,6)")


def _latest(value: Column) -> Column:
    """The value of the attempt with the latest start (ties: highest attempt id)."""
    return F.max_by(value, F.struct("started_at", "attempt_id"))


def run_audit(attempts: DataFrame) -> DataFrame:
    """One audit record per run: status, times, duration, retries, failures, step map."""
    last_per_step = attempts.groupBy("run_id", "task_name").agg(_latest(F.col("status")).alias("last_status"))
    steps = last_per_step.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("task_name", "last_status"))).alias("task_status"),
        F.max(F.when(F.col("task_name") == QUALITY_STEP, F.col("last_status"))).alias("_quality_last"),
        F.max(F.col("task_name") == QUALITY_STEP).alias("_has_quality"),
    )
    has_message = F.col("error_message").isNotNull()
    runs = attempts.groupBy("run_id").agg(
        F.max("batch_id").alias("batch_id"),
        F.max("entry_point").alias("entry_point"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("_last_finish"),
        F.count_if(F.col("status") == "RUNNING").alias("_running"),
        F.count_if(F.col("status") == "RETRY").cast("bigint").alias("retries"),
        F.count_if(F.col("status") == "FAILED").cast("bigint").alias("failed_tasks"),
        F.max_by(F.col("error_message"), F.when(has_message, F.struct("started_at", "attempt_id"))).alias(
            "error_message"
        ),
    )
    finished = F.when(F.col("_running") == 0, F.col("_last_finish"))
    duration = F.round(seconds_between(F.col("started_at"), F.col("finished_at")), 2).cast("decimal(20,2)")
    status = F.when(F.col("_running") > 0, "RUNNING").when(F.col("failed_tasks") > 0, "FAILED").otherwise("SUCCESS")
    quality = (
        F.when(~F.coalesce(F.col("_has_quality"), F.lit(False)), "NOT_RUN")
        .when(F.col("_quality_last") == "SUCCESS", "PASS")
        .otherwise("FAIL")
    )
    return (
        runs.join(steps, "run_id", "left")
        .withColumn("finished_at", finished)
        .withColumn("duration_seconds", duration)
        .withColumn("status", status)
        .withColumn("quality_status", quality)
        .select(RUN_AUDIT_COLUMNS)
    )


def task_failure_summary(attempts: DataFrame) -> DataFrame:
    """Per entry point and step: attempts, outcomes and mean attempt seconds."""
    seconds = seconds_between(F.col("started_at"), F.col("finished_at")).cast("double")
    return attempts.groupBy("entry_point", "task_name").agg(
        F.count("*").cast("bigint").alias("attempts"),
        F.count_if(F.col("status") == "SUCCESS").cast("bigint").alias("successes"),
        F.count_if(F.col("status") == "RETRY").cast("bigint").alias("retries"),
        F.count_if(F.col("status") == "FAILED").cast("bigint").alias("failures"),
        F.count_if(F.col("status") == "RUNNING").cast("bigint").alias("running"),
        F.avg(seconds).alias("mean_seconds"),
    )


def failed_runs(attempts: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Failed runs, the step that gave up, its error, and whether a later run of
    the same file succeeded."""
    runs = run_audit(attempts) if runs is None else runs
    gave_up = (
        attempts.where(F.col("status") == "FAILED")
        .groupBy("run_id")
        .agg(
            _latest(F.col("task_name")).alias("failed_task"),
            _latest(F.col("error_message")).alias("failed_error"),
        )
    )
    last_success = (
        runs.where((F.col("status") == "SUCCESS") & F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(F.max("started_at").alias("_last_success_start"))
    )
    failed = runs.where(F.col("status") == "FAILED").join(gave_up, "run_id", "left")
    return failed.join(last_success, "batch_id", "left").select(
        "run_id",
        "batch_id",
        "entry_point",
        "failed_task",
        F.col("failed_error").alias("error_message"),
        (F.col("batch_id").isNotNull() & F.coalesce(F.col("_last_success_start") > F.col("started_at"), F.lit(False))).alias(
            "recovered"
        ),
    )


def stopped_runs(attempts: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Runs that stopped mid-step, and the first run of the same file started afterwards.

    Stop events and run starts of one file are put on one time line; each stop
    takes the next start after it (a window over the file's few runs, no pairing).
    """
    runs = run_audit(attempts) if runs is None else runs
    stops = (
        attempts.where(F.col("status") == "RUNNING")
        .groupBy("run_id")
        .agg(
            _latest(F.col("task_name")).alias("stopped_task"),
            F.max("started_at").alias("stopped_at"),
        )
        .join(runs.select("run_id", "batch_id"), "run_id")
    )
    # Starts sort before stops at the same instant: a start must be strictly later.
    stop_events = stops.select(
        "batch_id",
        F.col("stopped_at").alias("_t"),
        F.lit(1).alias("_kind"),
        "run_id",
        F.lit(None).cast("bigint").alias("_start_run"),
        F.lit(None).cast("string").alias("_start_status"),
    )
    start_events = runs.where(F.col("batch_id").isNotNull()).select(
        "batch_id",
        F.col("started_at").alias("_t"),
        F.lit(0).alias("_kind"),
        "run_id",
        F.col("run_id").alias("_start_run"),
        F.col("status").alias("_start_status"),
    )
    timeline = Window.partitionBy("batch_id").orderBy("_t", "_kind", "run_id").rowsBetween(
        1, Window.unboundedFollowing
    )
    next_start = F.when(F.col("_kind") == 0, F.struct("_start_run", "_start_status"))
    following = (
        stop_events.where(F.col("batch_id").isNotNull())
        .unionByName(start_events)
        .withColumn("_next", F.first(next_start, ignorenulls=True).over(timeline))
        .where(F.col("_kind") == 1)
        .select("run_id", F.col("_next._start_run").alias("resumed_by"), F.col("_next._start_status").alias("resumed_status"))
    )
    return stops.join(following, "run_id", "left").select(
        "run_id", "batch_id", "stopped_task", "stopped_at", "resumed_by", "resumed_status"
    )


def entry_point_summary(runs: DataFrame) -> DataFrame:
    """Run health per entry point, from the run audit records."""
    return runs.groupBy("entry_point").agg(
        F.count("*").cast("bigint").alias("runs"),
        F.count_if(F.col("status") == "SUCCESS").cast("bigint").alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").cast("bigint").alias("failed"),
        F.count_if(F.col("status") == "RUNNING").cast("bigint").alias("stopped"),
        F.coalesce(F.sum("retries"), F.lit(0)).cast("bigint").alias("retries"),
        F.avg(F.col("duration_seconds").cast("double")).alias("mean_duration_seconds"),
    )

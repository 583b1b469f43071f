"""Monitoring of workflow task runs: failure rates, slow runs, error signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.time import utc_date
from fleetlake.operators.quantiles import exact_median

FAILED = ("FAILED", "TIMEDOUT")


def task_failure_rates(runs: DataFrame) -> DataFrame:
    """Per job and task, over finished runs: runs, failures and failure rate."""
    return (runs.where(F.col("status").isNotNull())
            .groupBy("job_name", "task_key")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("status").isin(*FAILED)).alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("runs")))


def slow_runs(runs: DataFrame, factor: float = 3.0) -> DataFrame:
    """Runs longer than ``factor`` times their task's exact median successful duration.

    The ratio is null for a median of 0.
    """
    keys = ["job_name", "task_key"]
    medians = exact_median(runs.where(F.col("status") == "SUCCESS"), keys, "duration_s",
                           "median_s")
    return (runs.where(F.col("duration_s").isNotNull())
            .join(medians, keys)
            .where(F.col("duration_s") > factor * F.col("median_s"))
            .select("run_id", "job_name", "task_key", "status", "duration_s", "median_s",
                    F.try_divide("duration_s", "median_s").alias("ratio")))


def failure_signatures(runs: DataFrame) -> DataFrame:
    """Failed and timed-out runs grouped by the first line of their error."""
    first_line = F.trim(F.regexp_extract(F.col("error_message"), r"^([^\r\n]*)", 1))
    signature = F.when(F.col("error_message").isNotNull(), first_line)
    return (runs.where(F.col("status").isin(*FAILED))
            .groupBy(signature.alias("signature"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_distinct("task_key").alias("tasks"),
                 F.min("started_at").alias("first_seen"),
                 F.max("started_at").alias("last_seen")))


def run_duration_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 duration per task from a bounded sketch."""
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return (runs.where(F.col("duration_s").isNotNull()).groupBy("task_key")
            .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
            .select("task_key", "runs", F.col("_q")[0].alias("p50_s"),
                    F.col("_q")[1].alias("p90_s"), F.col("_q")[2].alias("p99_s")))


def daily_run_summary(runs: DataFrame) -> DataFrame:
    """Per UTC day and job: runs, failures, retries and compute hours."""
    return (runs.groupBy(utc_date("started_at").alias("day"), "job_name")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("status").isin(*FAILED)).alias("failed"),
                 F.count_if(F.col("attempt") > 1).alias("retries"),
                 (F.coalesce(F.sum("duration_s"), F.lit(0.0)) / 3600.0).alias("compute_hours")))


# Reference SQL (DuckDB dialect) stating the same answers over job_runs.

TASK_FAILURE_RATES_SQL = """
SELECT job_name, task_key, count(*) AS runs, count_if(status IN ('FAILED', 'TIMEDOUT')) AS failed,
       count_if(status IN ('FAILED', 'TIMEDOUT')) / count(*) AS failure_rate
FROM job_runs WHERE status IS NOT NULL GROUP BY 1, 2
"""

SLOW_RUNS_SQL = """
WITH med AS (SELECT job_name, task_key, median(duration_s) AS median_s FROM job_runs
             WHERE status = 'SUCCESS' AND duration_s IS NOT NULL GROUP BY 1, 2)
SELECT r.run_id, r.job_name, r.task_key, r.status, r.duration_s, m.median_s,
       r.duration_s / m.median_s AS ratio
FROM job_runs r JOIN med m ON r.job_name = m.job_name AND r.task_key = m.task_key
WHERE r.duration_s IS NOT NULL AND r.duration_s > 3 * m.median_s
"""

FAILURE_SIGNATURES_SQL = """
SELECT CASE WHEN error_message IS NOT NULL
            THEN trim(regexp_extract(error_message, '^([^\r\n]*)', 1)) END AS signature,
       count(*) AS runs, count(DISTINCT task_key) AS tasks, min(started_at) AS first_seen,
       max(started_at) AS last_seen
FROM job_runs WHERE status IN ('FAILED', 'TIMEDOUT') GROUP BY 1
"""

DAILY_RUN_SUMMARY_SQL = """
SELECT CAST(started_at AS DATE) AS day, job_name, count(*) AS runs,
       count_if(status IN ('FAILED', 'TIMEDOUT')) AS failed, count_if(attempt > 1) AS retries,
       coalesce(sum(duration_s), 0) / 3600.0 AS compute_hours
FROM job_runs GROUP BY 1, 2
"""

RUN_DURATION_COUNTS_SQL = """
SELECT task_key, count(*) AS runs FROM job_runs WHERE duration_s IS NOT NULL GROUP BY 1
"""

"""The scheduled hourly refresh of the fleet tables.

One run loads landing files it has not loaded yet into bronze, adds their
clean readings to silver, and rebuilds the fleet status table.  Both
streaming steps keep checkpoints, so a run that stops part-way is simply
run again: files already loaded are skipped and no reading is written
twice.  Every run is recorded with its status in a run log.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators.status import fleet_status
from fleetlake.streaming import feed


class RefreshPaths:
    """Where one deployment of the refresh keeps its tables and checkpoints."""

    def __init__(self, base: str):
        self.base = base
        self.bronze = posixpath.join(base, "bronze")
        self.silver = posixpath.join(base, "silver")
        self.quarantine = posixpath.join(base, "quarantine")
        self.fleet_status = posixpath.join(base, "fleet_status")
        self.run_log = posixpath.join(base, "run_log")
        self.bronze_checkpoint = posixpath.join(base, "_checkpoints", "bronze")
        self.silver_checkpoint = posixpath.join(base, "_checkpoints", "silver")


def hourly_refresh(spark: SparkSession, landing_root: str, paths: RefreshPaths,
                   turbines: DataFrame, intervals: DataFrame, run_id: str) -> DataFrame:
    """Run the refresh once and return the rebuilt fleet status table."""
    started = dt.datetime.now(dt.timezone.utc)
    status = "SUCCESS"
    try:
        feed.ingest_new_files(spark, landing_root, paths.bronze, paths.bronze_checkpoint)
        feed.stream_silver(spark, landing_root, paths.silver, paths.quarantine,
                           paths.silver_checkpoint)
        rebuilt = fleet_status(turbines, intervals, feed.read_silver(spark, paths.silver))
        rebuilt.write.mode("overwrite").parquet(posixpath.join(paths.fleet_status, run_id))
    except Exception:
        status = "FAILED"
        raise
    finally:
        ended = dt.datetime.now(dt.timezone.utc)
        record = spark.createDataFrame([(run_id, started, ended, status)],
                                       "run_id STRING, started_at TIMESTAMP, "
                                       "ended_at TIMESTAMP, status STRING")
        record.write.mode("append").parquet(paths.run_log)
    return spark.read.parquet(posixpath.join(paths.fleet_status, run_id))

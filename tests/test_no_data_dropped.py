"""Late files, later days and zero medians must not change or lose results."""

import os
import time

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import maintenance, parts, runs


def test_features_do_not_look_ahead(spark):
    days = spark.range(6).select(
        F.lit("t1").alias("turbine_id"), F.date_add(F.lit("2025-03-01").cast("date"), F.col("id").cast("int")).alias("day"),
        *[(F.col("id") * F.col("id")).cast("double").alias(c) for c in maintenance.FEATURES
          if c not in ("was_faulty", "sensor_e_lift", "sensor_e_max_lift", "sensor_e_rise", "sensor_e_max_rise")],
        F.lit("ok").alias("status_at_start"))
    early = F.col("day") < "2025-03-04"
    names = ["day", *maintenance.FEATURES]
    assert (maintenance.model_features(days).where(early).select(names).orderBy("day").collect()
            == maintenance.model_features(days.where(early)).select(names).orderBy("day").collect())


def test_slow_runs_with_a_zero_median(spark):
    rows = [(1, "j", "t", "SUCCESS", 0.0), (2, "j", "t", "SUCCESS", 0.0), (3, "j", "t", "SUCCESS", 9.0)]
    table = spark.createDataFrame(rows, "run_id long, job_name string, task_key string, status string, duration_s double")
    slow = runs.slow_runs(table).collect()
    assert [(r.run_id, r.ratio) for r in slow] == [(3, None)]
    assert slow[0].median_s == pytest.approx(0)


def test_only_whole_part_objects_are_parsed(spark):
    # Lines made up for the test, some of them corrupted.
    lines = {
        '{"part_id":"a","sensors":["x",null],"stock_qty":-3,"lead_days":"54"}': ("a", ["x", None], -3, 54),
        ' {"part_id":"b","sensors":"x"} ': ("b", None, None, None),
        '{"part_id":"c"}{"part_id":"d"}': None,
        '{"part_id":"c"},{"part_id":"d"}': None,
        '{"part_id":"e"} junk}': None,
        '{"part_id":"f"': None,
        '["g"]': None,
        'null': None,
    }
    table = spark.createDataFrame([(v, "f") for v in lines], "value string, source_file string")
    got = {r.value: (r.part_id, r.sensors, r.stock_qty, r.lead_days) if r.parsed else None
           for r in parts.parse_part_lines(table).collect()}
    assert got == lines

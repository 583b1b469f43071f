"""Approximate queries within their bounds, the risk model's quality, and plan shapes."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fleetlake.plans import fleet as fleet_jobs
from fleetlake.plans import governance, landing, readings


def rank_ok(values, reported, q):
    n = len(values)
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == reported]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_energy_quantiles_within_rank_bound(spark, sf001):
    clean = readings.clean(spark, sf001).where(F.col("energy").isNotNull())
    values = {}
    for r in clean.select("turbine_id", "energy").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in fleet_jobs.energy_quantiles_approx(spark, sf001).collect():
        vs = values[r["turbine_id"]]
        assert r["values"] == len(vs)
        assert rank_ok(vs, r["p50"], 0.5) and rank_ok(vs, r["p95"], 0.95)


def test_run_duration_quantiles_within_rank_bound(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/job_runs.parquet").where("duration_s IS NOT NULL")
    values = {}
    for r in runs.select("task_key", "duration_s").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in governance.run_duration_quantiles(spark, sf001).collect():
        vs = values[r["task_key"]]
        assert r["runs"] == len(vs)
        for col, q in (("p50_s", 0.5), ("p90_s", 0.9), ("p99_s", 0.99)):
            assert rank_ok(vs, r[col], q)


def test_distinct_turbines_within_five_percent(spark, sf001):
    exact = {r[0]: r[1] for r in readings.clean(spark, sf001)
             .groupBy(F.to_date("ts").alias("d")).agg(F.count_distinct("turbine_id")).collect()}
    for r in fleet_jobs.distinct_turbines_approx(spark, sf001).collect():
        assert abs(r["turbines"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_risk_model_ranks_next_day_faults(spark, sf001):
    readings.reading_quality_report(spark, sf001)  # observes a query in this session
    scored = fleet_jobs.failure_risk_model(spark, sf001)
    labels = fleet_jobs.training_rows(spark, sf001).select("turbine_id", "day", "fails_next_day")
    rows = scored.join(labels, ["turbine_id", "day"])
    assert rows.count() == scored.count() > 0
    assert rows.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(
        rows.select("risk", F.col("fails_next_day").cast("double").alias("label")))
    assert auc >= 0.7 and not math.isnan(auc)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", [
    readings.silver_readings, readings.energy_delta, readings.sensor_d_vs_turbine_mean,
    fleet_jobs.rolling_energy_mean, fleet_jobs.readings_with_status, fleet_jobs.fleet_status,
    fleet_jobs.top_turbines_per_country, fleet_jobs.downtime_sessions,
    fleet_jobs.fault_precursor_stats, governance.effective_table_access,
    governance.tag_access_decisions, governance.masked_turbines_for_principal,
    landing.parts_per_sensor, landing.apply_turbine_changes], ids=lambda j: j.__name__)
def test_plans_stay_in_the_jvm_without_cross_products(spark, tiny, job):
    plan = job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in CROSS_NODES)


def test_scans_prune_columns(spark, tiny):
    df = readings.low_energy_readings(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "sensor_C" not in plan and "received_at" not in plan

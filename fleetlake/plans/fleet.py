"""Jobs over the clean readings, turbine master data and status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import fleet, maintenance, status
from fleetlake.plans.readings import SCHEMA, clean
from fleetlake.session import work_path
from fleetlake.sources.tables import ensure_schema, qualified, read_table, write_replace_schema


def turbines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "turbines")


def clean_status(spark: SparkSession, folder: str) -> DataFrame:
    return status.status_history_clean(read_table(spark, folder, "turbine_status"))


def hourly_energy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.hourly_energy_rollup(clean(spark, folder))


def daily_fleet_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.daily_fleet_kpis(clean(spark, folder), turbines(spark, folder))


def energy_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.energy_by_model(clean(spark, folder), turbines(spark, folder))


def rolling_energy_mean(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.rolling_energy_mean(clean(spark, folder))


def top_turbines_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.top_turbines_per_country(clean(spark, folder), turbines(spark, folder))


def reading_gaps(spark: SparkSession, folder: str, min_gap_s: float = 900.0) -> DataFrame:
    return fleet.reading_gaps(clean(spark, folder), min_gap_s)


def downtime_sessions(spark: SparkSession, folder: str, min_readings: int = 3) -> DataFrame:
    return fleet.downtime_sessions(clean(spark, folder), min_readings)


def sensor_energy_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.sensor_energy_correlation(clean(spark, folder))


def energy_histogram(spark: SparkSession, folder: str, width: float = 0.05) -> DataFrame:
    return fleet.energy_histogram(clean(spark, folder), width)


def sensor_anomalies(spark: SparkSession, folder: str, column: str = "sensor_e",
                     k: float = 3.0) -> DataFrame:
    return fleet.sensor_anomalies(clean(spark, folder), column, k)


def energy_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.energy_quantiles_approx(clean(spark, folder))


def distinct_turbines_approx(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.distinct_turbines_approx(clean(spark, folder))


def status_history_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the clean status history."""
    ensure_schema(spark, SCHEMA)
    name = qualified(SCHEMA, "turbine_status_clean")
    write_replace_schema(clean_status(spark, folder), name)
    return spark.table(name)


def readings_with_status(spark: SparkSession, folder: str) -> DataFrame:
    return status.readings_with_status(clean(spark, folder), clean_status(spark, folder))


def fleet_status(spark: SparkSession, folder: str) -> DataFrame:
    return status.fleet_status(turbines(spark, folder), clean_status(spark, folder),
                               clean(spark, folder))


def turbine_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return status.turbine_reliability(clean_status(spark, folder))


def fault_precursor_stats(spark: SparkSession, folder: str) -> DataFrame:
    return status.fault_precursor_stats(clean_status(spark, folder), clean(spark, folder))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.failure_training_set(clean(spark, folder), clean_status(spark, folder),
                                            turbines(spark, folder))


def failure_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the daily training table."""
    ensure_schema(spark, SCHEMA)
    name = qualified(SCHEMA, "failure_training_set")
    write_replace_schema(training_rows(spark, folder), name)
    return spark.table(name)


def failure_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier days, save the model, write and return the scored days."""
    ensure_schema(spark, SCHEMA)
    training = failure_training_set(spark, folder)
    model, scored = maintenance.failure_risk(training)
    model.write().overwrite().save(work_path(spark, "models", "failure_risk"))
    name = qualified(SCHEMA, "failure_risk_scores")
    write_replace_schema(scored, name)
    return spark.table(name)

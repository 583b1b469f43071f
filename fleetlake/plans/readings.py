"""Jobs over the sensor feed: landing checks, the silver table and the basic questions.

Each job takes a session and the folder holding the input tables, reads
what it needs, and returns its result as a DataFrame.  Jobs that keep a
table write it into the ``fleet`` schema first and return the table as
reread, so the result is landed before anyone reuses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from fleetlake.operators import analytics, cleaning
from fleetlake.sources.tables import ensure_schema, qualified, read_table, write_replace_schema

SCHEMA = "fleet"


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "turbine_readings")


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean readings derived from the raw feed in ``folder``."""
    return cleaning.clean_readings(raw_readings(spark, folder))


def silver_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver readings and the quarantine of rejected rows."""
    ensure_schema(spark, SCHEMA)
    raw = raw_readings(spark, folder)
    write_replace_schema(cleaning.quarantined_readings(raw),
                         qualified(SCHEMA, "readings_quarantine"))
    write_replace_schema(cleaning.clean_readings(raw), qualified(SCHEMA, "readings_silver"))
    return spark.table(qualified(SCHEMA, "readings_silver"))


def reading_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pass/fail counts per rule; rows failing any rule are written aside while they are counted."""
    ensure_schema(spark, SCHEMA)
    seen = Observation()
    write_replace_schema(cleaning.rejected_rows(raw_readings(spark, folder), seen), qualified(SCHEMA, "readings_rejected"))
    return cleaning.quality_report(spark, seen)


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.duplicate_deliveries(raw_readings(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.late_arrivals(raw_readings(spark, folder))


def column_profile_readings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.column_profile(raw_readings(spark, folder))


def landing_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.landing_inventory(raw_readings(spark, folder))


def preview_readings(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return cleaning.preview(raw_readings(spark, folder), n)


def sensor_ab_total(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sensor_ab_total(raw_readings(spark, folder))


def low_energy_readings(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.low_energy_readings(raw_readings(spark, folder))


def below_mean_for_turbines(spark: SparkSession, folder: str,
                            turbines: list[str] | None = None) -> DataFrame:
    return analytics.below_mean_for_turbines(raw_readings(spark, folder), turbines)


def sensor_d_vs_turbine_mean(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sensor_d_vs_turbine_mean(raw_readings(spark, folder))


def turbine_mean_energy(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.turbine_mean_energy(raw_readings(spark, folder))


def energy_delta(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.energy_delta(raw_readings(spark, folder))


def energy_level_bands(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.energy_level_bands(raw_readings(spark, folder))


def energy_level_function(spark: SparkSession, folder: str) -> DataFrame:
    """Create or replace ``categorize_energy`` and call it by name."""
    name = analytics.define_energy_function(spark)
    return analytics.energy_level_by_function(raw_readings(spark, folder), name)


def count_named_table(spark: SparkSession, folder: str,
                      table_name: str = "turbine_readings") -> DataFrame:
    """Count a table chosen at run time among the fleet's input tables."""
    for name in ("turbine_readings", "turbines", "turbine_status"):
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return analytics.count_named_table(spark, table_name)


def orphan_turbine_references(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.orphan_references(
        raw_readings(spark, folder), read_table(spark, folder, "turbine_status"),
        read_table(spark, folder, "part_records"), read_table(spark, folder, "turbine_changes"),
        read_table(spark, folder, "turbines"))


def coordinate_validation(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.coordinate_problems(read_table(spark, folder, "turbines"))

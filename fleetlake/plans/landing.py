"""Landing jobs for master data and parts, and jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import analytics, changes, fleet, parts
from fleetlake.plans.readings import SCHEMA
from fleetlake.sources.files import read_json_lines
from fleetlake.sources.tables import (describe_columns, ensure_schema, qualified, read_table,
                                      write_merge_schema, write_replace_schema)


def land_turbines_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Drop sentinel coordinates, save the intermediate table, reread it, type it, save it."""
    ensure_schema(spark, SCHEMA)
    intermediate = qualified(SCHEMA, "turbine_intermediate")
    target = qualified(SCHEMA, "turbine")
    write_merge_schema(fleet.drop_sentinel_coordinates(read_table(spark, folder, "turbines")),
                       intermediate)
    write_merge_schema(fleet.typed_coordinates(spark.table(intermediate)), target)
    return spark.table(target).select("turbine_id", "model", "site", "country", "lat", "long",
                                      "rated_kw", "commissioned")


def turbines_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The typed turbine rows, as :func:`land_turbines_silver` lands them."""
    return land_turbines_silver(spark, folder)


def parsed_parts(spark: SparkSession, folder: str) -> DataFrame:
    return parts.parse_part_lines(read_table(spark, folder, "part_records"))


def land_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Land the parts from the lines in the folder's ``part_records`` table."""
    return _land_parts(spark, parsed_parts(spark, folder))


def land_part_files(spark: SparkSession, path: str) -> DataFrame:
    """Land the parts from a folder of JSON Lines files."""
    return _land_parts(spark, parts.part_records(read_json_lines(spark, path, parts.PART_JSON_SCHEMA)))


def scan_part_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per part record in a folder of JSON Lines files; bad lines go to quarantine."""
    parsed = parts.part_records(read_json_lines(spark, path, parts.PART_JSON_SCHEMA))
    _quarantine_parts(spark, parsed)
    return parsed.where("parsed").select(*parts.PART_COLUMNS)


def _quarantine_parts(spark: SparkSession, parsed: DataFrame) -> None:
    ensure_schema(spark, SCHEMA)
    write_replace_schema(parts.part_quarantine(parsed), qualified(SCHEMA, "parts_quarantine"))


def _land_parts(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    """Quarantine bad lines and write the exploded parts table."""
    _quarantine_parts(spark, parsed)
    target = qualified(SCHEMA, "parts")
    write_merge_schema(parts.part_rows(parsed), target)
    return spark.table(target)


def describe_landed_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and types of the landed parts table."""
    land_parts(spark, folder)
    return describe_columns(spark, qualified(SCHEMA, "parts"))


def parts_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return parts.parts_per_sensor(parts.part_rows(parsed_parts(spark, folder)))


def parts_stock_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return parts.parts_stock_by_country(parsed_parts(spark, folder),
                                        read_table(spark, folder, "turbines"))


def apply_turbine_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the next turbine snapshot after the change feed."""
    ensure_schema(spark, SCHEMA)
    base = changes.base_snapshot(read_table(spark, folder, "turbines"))
    snapshot = changes.apply_changes(base, read_table(spark, folder, "turbine_changes"))
    name = qualified(SCHEMA, "turbine_snapshot")
    write_replace_schema(snapshot, name)
    return spark.table(name)


def turbine_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    base = changes.base_snapshot(read_table(spark, folder, "turbines"))
    new = changes.apply_changes(base, read_table(spark, folder, "turbine_changes"))
    return changes.snapshot_diff(base, new.drop("last_seq"))


def turbine_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    return changes.scd2_history(read_table(spark, folder, "turbine_changes"))


def user_schema_names(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.user_schema_names(read_table(spark, folder, "group_members"))

"""The fleet's basic questions over the bronze readings, where every value is text.

Each function takes the bronze readings (``turbine_id``, ``timestamp``,
``sensor_A`` .. ``sensor_F``, ``energy`` as text) and returns a DataFrame.
Text is parsed explicitly with :mod:`fleetlake.functions.parse`, so bad
text yields NULL instead of an error or a silent string comparison, and
numbers compare numerically.  Where a question is also asked in SQL, the
SQL text sits next to it and gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.exact import exact_mean, exact_means, is_below
from fleetlake.functions.parse import parse_double
from fleetlake.functions import sql_text as _q
from fleetlake.operators.ordered import lag_within


def sensor_ab_total(bronze: DataFrame, dtype: str = "double") -> DataFrame:
    """turbine_id, sensor_A, sensor_B, energy and the numeric A + B."""
    total = parse_double("sensor_A").cast(dtype) + parse_double("sensor_B").cast(dtype)
    return bronze.select("turbine_id", "sensor_A", "sensor_B", "energy",
                         total.alias("total_sensor_ab"))


def low_energy_readings(bronze: DataFrame, energy_below: float = 0.0029,
                        sensor_a_above: float = -1.0) -> DataFrame:
    """Readings with energy strictly below and sensor A strictly above a bound."""
    keep = ((parse_double("energy") < energy_below)
            & (parse_double("sensor_A") > sensor_a_above))
    return bronze.where(keep).select("turbine_id", "timestamp", "energy")


def busiest_turbines(bronze: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` non-null turbine ids with most rows, ties to the smaller id."""
    return (bronze.where(F.col("turbine_id").isNotNull()).groupBy("turbine_id").count()
            .orderBy(F.desc("count"), F.asc("turbine_id")).limit(n).select("turbine_id"))


def below_mean_for_turbines(bronze: DataFrame, turbines: list[str] | DataFrame | None = None
                            ) -> DataFrame:
    """Readings of chosen turbines whose energy is below the whole-table mean.

    Mean and comparison are exact.  Turbines may be a list of ids or a
    one-column DataFrame of ids; by default the two busiest turbines.
    """
    mean = exact_mean(bronze, "energy")
    chosen = bronze.where(is_below("energy", mean) if mean is not None else F.lit(False))
    if isinstance(turbines, list):
        chosen = chosen.where(F.col("turbine_id").isin(turbines))
    else:
        ids = turbines if turbines is not None else busiest_turbines(bronze)
        chosen = chosen.join(ids.select("turbine_id").distinct(), "turbine_id", "left_semi")
    return chosen.select("turbine_id", "energy")


def turbine_sensor_d_mean(bronze: DataFrame) -> DataFrame:
    """Per-turbine mean of the parsed sensor D, unrounded."""
    return (bronze.groupBy("turbine_id")
            .agg(F.avg(parse_double("sensor_D")).alias("avg_sensor_D")))


def sensor_d_vs_turbine_mean(bronze: DataFrame) -> DataFrame:
    """Readings with their turbine's mean sensor D; by turbine, then D descending.

    An inner equi-join with the per-turbine means, so NULL ids drop out.
    The means are one row per turbine; adaptive execution broadcasts them
    when they are small and splits a hot turbine's partition otherwise.
    """
    means = turbine_sensor_d_mean(bronze)
    readings = bronze.select("turbine_id", parse_double("sensor_D").alias("sensor_D"))
    return (readings.join(means, "turbine_id", "inner")
            .orderBy(F.asc("turbine_id"), F.desc_nulls_last("sensor_D")))


def turbine_mean_energy(bronze: DataFrame, places: int = 6) -> DataFrame:
    """Mean energy per turbine (NULL id included), highest first.

    The mean is exact at any magnitude and rounded half away from zero,
    so the sixth place is right where a binary mean would round the wrong
    way.
    """
    return (exact_means(bronze, ["turbine_id"], "energy", places, "avg_energy")
            .orderBy(F.desc_nulls_last("avg_energy")))


def energy_delta(bronze: DataFrame) -> DataFrame:
    """Previous energy of the same turbine and the change from it.

    Rows are ordered per turbine by the timestamp text (NULL first), then
    msg_seq, received_at and source_file (then the energy text, so rows tied
    on all of these still get one repeatable order).  The computation is bucketed by
    the first 13 characters of the timestamp text (its hour), which is
    monotone in text order, so a busy turbine spreads over many tasks.
    """
    parsed = bronze.select("turbine_id", "timestamp", parse_double("energy").alias("energy"),
                           "msg_seq", "received_at", "source_file",
                           F.col("energy").alias("energy_text"))
    order = ["timestamp", "msg_seq", "received_at", "source_file", "energy_text"]
    out = lag_within(parsed, ["turbine_id"], order, ["energy"],
                     F.substring("timestamp", 1, 13), prefix="previous_")
    return out.select("turbine_id", "timestamp", "energy", "previous_energy",
                      (F.col("energy") - F.col("previous_energy")).alias("delta_energy"))


def energy_level(value: Column, threshold: float = 0.1, null_label: str | None = None
                 ) -> Column:
    """High above the threshold, Low below, Normal equal; NULL gives null_label."""
    return (F.when(value > threshold, F.lit("High"))
            .when(value < threshold, F.lit("Low"))
            .when(value == threshold, F.lit("Normal"))
            .otherwise(F.lit(null_label)))


def energy_level_bands(bronze: DataFrame, threshold: float = 0.1,
                       null_label: str | None = None) -> DataFrame:
    """Each reading's energy band; unknown energy stays unlabelled by default."""
    return bronze.select("turbine_id", "energy",
                         energy_level(parse_double("energy"), threshold, null_label)
                         .alias("energy_level"))


def categorize_energy_ddl(name: str = "categorize_energy", threshold: float = 0.1) -> str:
    """DDL of the stored banding function; a NULL argument falls through to Normal."""
    return (f"CREATE OR REPLACE FUNCTION {name}(energy DOUBLE) RETURNS STRING "
            f"RETURN CASE WHEN energy > {threshold!r} THEN 'High' "
            f"WHEN energy < {threshold!r} THEN 'Low' ELSE 'Normal' END")


def define_energy_function(spark: SparkSession, name: str = "categorize_energy",
                           threshold: float = 0.1) -> str:
    """Create or replace the stored SQL function and return its name.

    The body is SQL, so the optimizer inlines it as a CASE expression inside
    generated code; no Python runs per row.
    """
    spark.sql(categorize_energy_ddl(name, threshold))
    return name


def energy_level_by_function(bronze: DataFrame, name: str = "categorize_energy") -> DataFrame:
    """Call the stored function, looked up by its catalog name, on each reading."""
    return bronze.select("turbine_id", "energy",
                         F.call_function(name, parse_double("energy")).alias("energy_level"))


def user_schema_names(members: DataFrame, member_col: str = "member",
                      suffix: str = "_schema") -> DataFrame:
    """Personal schema names: the part before the first @, dots as underscores."""
    users = members.where(F.col("member_type") == "USER").select(member_col).distinct()
    local = F.substring_index(F.col(member_col), "@", 1)
    return users.select(F.col(member_col).alias("member"),
                        F.concat(F.translate(local, ".", "_"), F.lit(suffix)).alias("schema_name"))


def count_named_table(spark: SparkSession, table_name: str | None) -> DataFrame:
    """Row count of the table named at run time, bound as an identifier.

    The name is never pasted into the query text, so it cannot change the
    query; an unknown, empty or missing name raises.
    """
    if table_name is None or not str(table_name).strip():
        raise ValueError("table_name must name a readable table")
    return spark.sql(
        "SELECT CAST(:name AS STRING) AS table_name, count(*) AS row_count "
        "FROM IDENTIFIER(:name)", args={"name": table_name})


# Reference SQL (DuckDB dialect) over the bronze readings, as the tests use it.

SENSOR_AB_TOTAL_SQL = f"""
SELECT turbine_id, sensor_A, sensor_B, energy, {_q.num('sensor_A')} + {_q.num('sensor_B')}
       AS total_sensor_ab
FROM turbine_readings
"""

LOW_ENERGY_READINGS_SQL = f"""
SELECT turbine_id, timestamp, energy FROM turbine_readings
WHERE {_q.num('energy')} < 0.0029 AND {_q.num('sensor_A')} > -1.0
"""

BELOW_MEAN_FOR_TURBINES_SQL = f"""
WITH busiest AS (
  SELECT turbine_id FROM turbine_readings WHERE turbine_id IS NOT NULL
  GROUP BY turbine_id ORDER BY count(*) DESC, turbine_id LIMIT 2)
SELECT turbine_id, energy FROM turbine_readings
WHERE turbine_id IN (SELECT turbine_id FROM busiest)
  AND {_q.exact('energy')} < (SELECT avg({_q.exact('energy')}) FROM turbine_readings)
"""

SENSOR_D_VS_TURBINE_MEAN_SQL = f"""
WITH means AS (SELECT turbine_id, avg({_q.num('sensor_D')}) AS avg_sensor_D
               FROM turbine_readings GROUP BY turbine_id)
SELECT r.turbine_id, {_q.num('r.sensor_D')} AS sensor_D, m.avg_sensor_D
FROM turbine_readings r JOIN means m ON r.turbine_id = m.turbine_id
ORDER BY r.turbine_id, sensor_D DESC NULLS LAST
"""

TURBINE_MEAN_ENERGY_SQL = f"""
SELECT turbine_id, CAST(round(avg({_q.exact('energy')}), 6) AS DOUBLE) AS avg_energy
FROM turbine_readings GROUP BY turbine_id ORDER BY avg_energy DESC NULLS LAST
"""

ENERGY_DELTA_SQL = f"""
SELECT turbine_id, timestamp, energy, previous_energy, energy - previous_energy AS delta_energy
FROM (SELECT turbine_id, timestamp, {_q.num('energy')} AS energy,
             lag({_q.num('energy')}) OVER (
               PARTITION BY turbine_id
               ORDER BY timestamp NULLS FIRST, msg_seq, received_at, source_file,
                        energy NULLS FIRST)
               AS previous_energy
      FROM turbine_readings) d
"""

ENERGY_LEVEL_BANDS_SQL = f"""
SELECT turbine_id, energy,
       CASE WHEN {_q.num('energy')} > 0.1 THEN 'High' WHEN {_q.num('energy')} < 0.1 THEN 'Low'
            WHEN {_q.num('energy')} = 0.1 THEN 'Normal' END AS energy_level
FROM turbine_readings
"""

ENERGY_LEVEL_FUNCTION_SQL = f"""
SELECT turbine_id, energy,
       CASE WHEN {_q.num('energy')} > 0.1 THEN 'High' WHEN {_q.num('energy')} < 0.1 THEN 'Low'
            ELSE 'Normal' END AS energy_level
FROM turbine_readings
"""

USER_SCHEMA_NAMES_SQL = """
SELECT DISTINCT member, replace(split_part(member, '@', 1), '.', '_') || '_schema' AS schema_name
FROM group_members WHERE member_type = 'USER'
"""

COUNT_NAMED_TABLE_SQL = """
SELECT 'turbine_readings' AS table_name, count(*) AS row_count FROM turbine_readings
"""

"""The basic analytic queries in Spark SQL, with the table bound as an identifier.

The same questions as :mod:`fleetlake.operators.analytics`, written as SQL
for users who work in SQL.  The readings table is bound with
``IDENTIFIER(:readings)``, so the name is a parameter and never pasted into
the text.  Text parsing uses two temporary SQL functions with the same rules
as the DataFrame code; SQL functions are inlined by the analyzer, so the
plans match the DataFrame plans apart from the per-turbine lag, which in SQL
is a plain window per turbine (the DataFrame form buckets it by hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators.analytics import define_energy_function

NUMBER_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION fleet_number(t STRING) RETURNS DOUBLE
RETURN CASE
  WHEN abs(try_cast(trim(t) AS DOUBLE)) < double('inf')
   AND instr(trim(t), 'x') = 0 AND instr(trim(t), 'X') = 0
   AND substring(trim(t), -1, 1) NOT IN ('d', 'D', 'f', 'F')
   AND substring(trim(t), 1, 1) > ' ' AND substring(trim(t), -1, 1) > ' '
  THEN try_cast(trim(t) AS DOUBLE) END
"""

EXACT_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION fleet_exact(t STRING) RETURNS DECIMAL(38,12)
RETURN CASE WHEN fleet_number(t) IS NOT NULL THEN try_cast(trim(t) AS DECIMAL(38,12)) END
"""

QUERIES = {
    "sensor_ab_total": """
        SELECT turbine_id, sensor_A, sensor_B, energy,
               fleet_number(sensor_A) + fleet_number(sensor_B) AS total_sensor_ab
        FROM IDENTIFIER(:readings)""",
    "low_energy_readings": """
        SELECT turbine_id, timestamp, energy FROM IDENTIFIER(:readings)
        WHERE fleet_number(energy) < 0.0029 AND fleet_number(sensor_A) > -1.0""",
    "below_mean_for_turbines": """
        WITH busiest AS (
          SELECT turbine_id FROM IDENTIFIER(:readings) WHERE turbine_id IS NOT NULL
          GROUP BY turbine_id ORDER BY count(*) DESC, turbine_id LIMIT 2)
        SELECT turbine_id, energy FROM IDENTIFIER(:readings)
        WHERE turbine_id IN (SELECT turbine_id FROM busiest)
          AND fleet_exact(energy) < (SELECT avg(fleet_exact(energy)) FROM IDENTIFIER(:readings))""",
    "sensor_d_vs_turbine_mean": """
        WITH means AS (
          SELECT turbine_id, avg(fleet_number(sensor_D)) AS avg_sensor_D
          FROM IDENTIFIER(:readings) GROUP BY turbine_id)
        SELECT r.turbine_id, fleet_number(r.sensor_D) AS sensor_D, m.avg_sensor_D
        FROM IDENTIFIER(:readings) r JOIN means m ON r.turbine_id = m.turbine_id
        ORDER BY r.turbine_id, sensor_D DESC NULLS LAST""",
    "turbine_mean_energy": """
        SELECT turbine_id, CAST(round(avg(fleet_exact(energy)), 6) AS DOUBLE) AS avg_energy
        FROM IDENTIFIER(:readings) GROUP BY turbine_id ORDER BY avg_energy DESC NULLS LAST""",
    "energy_delta": """
        SELECT turbine_id, timestamp, energy, previous_energy,
               energy - previous_energy AS delta_energy
        FROM (SELECT turbine_id, timestamp, fleet_number(energy) AS energy,
                     lag(fleet_number(energy)) OVER (
                       PARTITION BY turbine_id
                       ORDER BY timestamp, msg_seq, received_at, source_file, energy)
                       AS previous_energy
              FROM IDENTIFIER(:readings))""",
    "energy_level_bands": """
        SELECT turbine_id, energy,
               CASE WHEN fleet_number(energy) > 0.1 THEN 'High'
                    WHEN fleet_number(energy) < 0.1 THEN 'Low'
                    WHEN fleet_number(energy) = 0.1 THEN 'Normal' END AS energy_level
        FROM IDENTIFIER(:readings)""",
    "energy_level_function": """
        SELECT turbine_id, energy, IDENTIFIER(:function)(fleet_number(energy)) AS energy_level
        FROM IDENTIFIER(:readings)""",
}


def run_sql(spark: SparkSession, name: str, readings: str,
            function: str = "categorize_energy") -> DataFrame:
    """Run one of the :data:`QUERIES` against the table or view named ``readings``."""
    spark.sql(NUMBER_FUNCTION)
    spark.sql(EXACT_FUNCTION)
    args = {"readings": readings}
    if name == "energy_level_function":
        define_energy_function(spark, function)
        args["function"] = function
    return spark.sql(QUERIES[name], args=args)

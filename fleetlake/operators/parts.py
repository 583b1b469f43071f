"""Spare-part records: parsing JSON lines, the parts table and stock reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from fleetlake.functions import sql_text as _q
from fleetlake.functions.parse import normalize_id, normalize_upper, parse_json_object
from fleetlake.operators.fleet import turbine_dim

# Numbers are read as text first so that a quoted count ("54") is accepted, and
# so are the sensors, which a second schema reads as a list.
PART_JSON_SCHEMA = StructType([
    StructField("part_id", StringType()),
    StructField("turbine_id", StringType()),
    StructField("name", StringType()),
    StructField("type", StringType()),
    StructField("sensors", StringType()),
    StructField("stock_qty", StringType()),
    StructField("supplier", StringType()),
    StructField("lead_days", StringType()),
    StructField("notes", StringType()),
])
SENSORS_JSON_SCHEMA = StructType([StructField("sensors", ArrayType(StringType()))])
PART_COLUMNS = ["part_id", "turbine_id", "name", "type", "sensors", "stock_qty", "supplier",
                "lead_days", "notes"]


def _count(c: Column) -> Column:
    """A whole number (quoted or not) as BIGINT, anything else NULL."""
    text = F.trim(c)
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def parse_part_lines(lines: DataFrame) -> DataFrame:
    """Parse (value, source_file) lines; see :func:`part_records`.  Blank lines are dropped."""
    return part_records(lines.where(F.trim("value") != "")
                        .withColumn("record", parse_json_object("value", PART_JSON_SCHEMA)))


def part_records(lines: DataFrame) -> DataFrame:
    """Part columns of lines with a ``record``; adds ``parsed`` (true for a whole JSON object).

    A line that is cut off, holds anything besides one JSON object, or is none
    has no record and keeps ``parsed`` false so it can be quarantined.
    ``sensors`` is NULL when the object holds no list there.
    """
    return lines.select(
        "value", "source_file", F.col("record").isNotNull().alias("parsed"),
        *[F.col(f"record.{c}").alias(c) for c in ["part_id", "turbine_id", "name", "type"]],
        parse_json_object("value", SENSORS_JSON_SCHEMA).sensors.alias("sensors"),
        _count(F.col("record.stock_qty")).alias("stock_qty"),
        F.col("record.supplier").alias("supplier"),
        _count(F.col("record.lead_days")).alias("lead_days"),
        F.col("record.notes").alias("notes"))


def part_rows(parsed: DataFrame) -> DataFrame:
    """One row per part and listed sensor; parts without sensors give none."""
    return (parsed.where("parsed")
            .withColumn("sensors", F.explode("sensors"))
            .select(*PART_COLUMNS))


def part_quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that are not one complete JSON object, with their source file."""
    return parsed.where(~F.col("parsed")).select("value", "source_file")


def parts_per_sensor(parts: DataFrame) -> DataFrame:
    """Per sensor name: distinct parts, distinct turbines and total stock."""
    rows = parts.distinct()
    per_part = (rows.groupBy("sensors", "part_id")
                .agg(F.max("stock_qty").alias("stock_qty")))
    stock = per_part.groupBy("sensors").agg(
        F.count("part_id").alias("parts"), F.sum("stock_qty").alias("stock_total"))
    turbines = rows.groupBy("sensors").agg(F.count_distinct("turbine_id").alias("turbines"))
    return (stock.join(turbines, stock["sensors"].eqNullSafe(turbines["sensors"]))
            .select(stock["sensors"], "parts", "turbines", "stock_total"))


def parts_stock_by_country(parsed: DataFrame, turbines: DataFrame) -> DataFrame:
    """Stock and mean lead time of parts per country of their turbine."""
    parts = (parsed.where("parsed").where(F.col("part_id").isNotNull())
             .groupBy("part_id")
             .agg(F.min(normalize_id("turbine_id")).alias("turbine_id"),
                  F.max("stock_qty").alias("stock_qty"),
                  F.max("lead_days").alias("lead_days")))
    dim = turbine_dim(turbines).select("turbine_id", normalize_upper("country").alias("country"))
    return (parts.join(dim, "turbine_id", "left")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("parts"),
                 F.sum("stock_qty").alias("stock_total"),
                 F.avg("lead_days").alias("avg_lead_days")))


# Reference SQL (DuckDB dialect) for the parts jobs over the raw part lines.

_COUNT_TEXT = "trim(json_extract_string(value, '$.{0}'))"

PARSED_PARTS_SQL = f"""
SELECT json_extract_string(value, '$.part_id') AS part_id,
       json_extract_string(value, '$.turbine_id') AS turbine_id,
       json_extract_string(value, '$.name') AS name,
       json_extract_string(value, '$.type') AS type,
       TRY_CAST(json_extract(value, '$.sensors') AS VARCHAR[]) AS sensor_list,
       CASE WHEN regexp_full_match({_COUNT_TEXT.format('stock_qty')}, '-?[0-9]+')
            THEN TRY_CAST({_COUNT_TEXT.format('stock_qty')} AS BIGINT) END AS stock_qty,
       json_extract_string(value, '$.supplier') AS supplier,
       CASE WHEN regexp_full_match({_COUNT_TEXT.format('lead_days')}, '-?[0-9]+')
            THEN TRY_CAST({_COUNT_TEXT.format('lead_days')} AS BIGINT) END AS lead_days,
       json_extract_string(value, '$.notes') AS notes
FROM part_records
WHERE trim(value) <> '' AND json_valid(value) AND starts_with(ltrim(value), '{{')
  AND ends_with(rtrim(value), '}}')
"""

LAND_PARTS_SQL = f"""
SELECT part_id, turbine_id, name, type, sensors, stock_qty, supplier, lead_days, notes
FROM (SELECT *, unnest(sensor_list) AS sensors FROM ({PARSED_PARTS_SQL}) p) e
"""

PARTS_PER_SENSOR_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({LAND_PARTS_SQL}) l),
per_part AS (SELECT sensors, part_id, max(stock_qty) AS stock_qty FROM r GROUP BY 1, 2),
stock AS (SELECT sensors, count(part_id) AS parts, sum(stock_qty) AS stock_total
          FROM per_part GROUP BY 1),
turb AS (SELECT sensors, count(DISTINCT turbine_id) AS turbines FROM r GROUP BY 1)
SELECT s.sensors, s.parts, t.turbines, CAST(s.stock_total AS BIGINT) AS stock_total
FROM stock s JOIN turb t ON s.sensors IS NOT DISTINCT FROM t.sensors
"""

PARTS_STOCK_BY_COUNTRY_SQL = f"""
WITH p AS (SELECT part_id, min(nullif(lower(trim(turbine_id)), '')) AS turbine_id,
                  max(stock_qty) AS stock_qty, max(lead_days) AS lead_days
           FROM ({PARSED_PARTS_SQL}) x WHERE part_id IS NOT NULL GROUP BY part_id),
dim AS ({_q.TURBINE_DIM_SQL})
SELECT upper(trim(d.country)) AS country, count(*) AS parts,
       CAST(sum(p.stock_qty) AS BIGINT) AS stock_total, avg(p.lead_days) AS avg_lead_days
FROM p LEFT JOIN dim d ON p.turbine_id = d.turbine_id GROUP BY 1
"""

DESCRIBE_LANDED_PARTS_SQL = """
SELECT * FROM (VALUES (1, 'part_id', 'string'), (2, 'turbine_id', 'string'),
                      (3, 'name', 'string'), (4, 'type', 'string'), (5, 'sensors', 'string'),
                      (6, 'stock_qty', 'bigint'), (7, 'supplier', 'string'),
                      (8, 'lead_days', 'bigint'), (9, 'notes', 'string'))
  AS t(position, col_name, data_type)
"""

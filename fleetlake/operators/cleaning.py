"""From landed sensor text to clean, typed readings, and reports on the raw feed.

The raw feed (``turbine_readings``) keeps every value as text, exactly as a
CSV landing delivers it.  ``clean_readings`` defines the clean readings that
the analytic jobs use:

* ids are trimmed and lower-cased; rows without an id are quarantined;
* the event time must be exactly ``yyyy-MM-dd HH:mm:ss.SSS`` and is read as
  UTC; rows with any other shape are quarantined;
* sensor and energy text is trimmed and parsed as a decimal number, other
  text becomes NULL;
* rows equal in (turbine_id, ts, msg_seq) are one reading, kept from the
  earliest received copy (then the smallest source file).

Everything is a single scan plus one hash exchange on the reading key.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.parse import (normalize_id, parse_double,
                                       parse_event_time, seconds_between)
from fleetlake.functions import sql_text as _q
from fleetlake.functions.time import utc_date
from fleetlake.operators.parts import PARSED_PARTS_SQL

RAW_SENSORS = ["sensor_A", "sensor_B", "sensor_C", "sensor_D", "sensor_E", "sensor_F"]
CLEAN_SENSORS = [s.lower() for s in RAW_SENSORS]
READING_KEY = ["turbine_id", "ts", "msg_seq"]
CLEAN_COLUMNS = ["turbine_id", "ts", *CLEAN_SENSORS, "energy", "msg_seq", "source_file",
                 "received_at"]


def typed_readings(raw: DataFrame) -> DataFrame:
    """Parse every raw row; adds ``reject_reason`` (NULL for good rows)."""
    out = raw.select(
        normalize_id("turbine_id").alias("turbine_id"),
        parse_event_time("timestamp").alias("ts"),
        *[parse_double(s).alias(s.lower()) for s in RAW_SENSORS],
        parse_double("energy").alias("energy"),
        F.col("msg_seq").cast("bigint").alias("msg_seq"),
        "source_file",
        "received_at",
        F.col("turbine_id").alias("raw_turbine_id"),
        F.col("timestamp").alias("raw_timestamp"),
    )
    reason = (F.when(F.col("turbine_id").isNull(), F.lit("missing_turbine_id"))
              .when(F.col("ts").isNull(), F.lit("bad_timestamp")))
    return out.withColumn("reject_reason", reason)


def first_received(df: DataFrame, key: list[str], tiebreak: list[str] = ()) -> DataFrame:
    """Keep, per key, the row received first (then the smallest source file).

    Re-deliveries are about one row in a hundred, so a map-side partial
    aggregation would barely shrink the shuffle while sorting every input
    partition; one hash exchange on the key and a sorted window per key is
    cheaper.  ``tiebreak`` columns (ascending, NULL first) make the pick
    repeatable when copies differ in nothing else.
    """
    order = Window.partitionBy(*key).orderBy(
        "received_at", "source_file", *[F.col(c).asc_nulls_first() for c in tiebreak])
    return (df.withColumn("_copy", F.row_number().over(order))
            .where(F.col("_copy") == 1).drop("_copy"))


def dedupe_readings(typed: DataFrame) -> DataFrame:
    """One row per reading key of typed readings, from the earliest received copy."""
    return first_received(typed, READING_KEY).select(*CLEAN_COLUMNS)


def clean_readings(raw: DataFrame) -> DataFrame:
    """The clean readings: typed, valid, one row per reading.

    Copies are collapsed on the raw text first: (normalized id, timestamp
    text, msg_seq) identifies the same readings as (id, parsed ts, msg_seq),
    since only one text gives a valid time.  Parsing then runs after the
    shuffle, once per reading, spread over all shuffle partitions.
    """
    texts = [*RAW_SENSORS, "energy"]
    keyed = raw.select(normalize_id("turbine_id").alias("turbine_id"), "timestamp",
                       F.col("msg_seq").cast("bigint").alias("msg_seq"), "received_at",
                       "source_file", *texts).where(F.col("turbine_id").isNotNull())
    first = first_received(keyed, ["turbine_id", "timestamp", "msg_seq"], tiebreak=texts)
    parsed = first.select(
        "turbine_id", parse_event_time("timestamp").alias("ts"),
        *[parse_double(s).alias(s.lower()) for s in RAW_SENSORS],
        parse_double("energy").alias("energy"), "msg_seq", "source_file", "received_at")
    return parsed.where(F.col("ts").isNotNull()).select(*CLEAN_COLUMNS)


def newest_readings(raw: DataFrame) -> DataFrame:
    """Each turbine's clean reading of greatest time, then ``msg_seq``.

    The same rows as picking from :func:`clean_readings`, but only the newest row of each turbine in each
    input partition is shuffled, and only the rows picked have their numbers parsed.
    """
    texts = [*RAW_SENSORS, "energy"]
    timed = raw.select(normalize_id("turbine_id").alias("turbine_id"), parse_event_time("timestamp").alias("ts"),
                       F.col("msg_seq").cast("bigint").alias("msg_seq"), "received_at", "source_file", *texts)
    order = Window.partitionBy("turbine_id").orderBy(
        F.desc("ts"), F.desc_nulls_last("msg_seq"), "received_at", "source_file", *[F.asc_nulls_first(c) for c in texts])
    return (timed.where(F.col("turbine_id").isNotNull() & F.col("ts").isNotNull())
            .withColumn("_place", F.row_number().over(order)).where(F.col("_place") == 1)
            .select("turbine_id", "ts", *[parse_double(s).alias(s.lower()) for s in RAW_SENSORS],
                    parse_double("energy").alias("energy"), "msg_seq", "source_file", "received_at"))


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Raw rows left out of the clean readings, with the reason."""
    typed = typed_readings(raw).where(F.col("reject_reason").isNotNull())
    return typed.select(F.col("raw_turbine_id").alias("turbine_id"),
                        F.col("raw_timestamp").alias("timestamp"),
                        "msg_seq", "source_file", "received_at", "reject_reason")


# --------------------------------------------------------------------------
# Quality rules
# --------------------------------------------------------------------------

def quality_rules() -> dict[str, Column]:
    """Named row rules over the raw feed; an undecidable rule is false."""
    event_time = parse_event_time("timestamp")
    energy = parse_double("energy")
    sensors_ok = F.lit(True)
    for s in RAW_SENSORS:
        sensors_ok = sensors_ok & parse_double(s).isNotNull()
    return {
        "id_present": F.coalesce(F.trim("turbine_id") != "", F.lit(False)),
        "time_valid": event_time.isNotNull(),
        "energy_numeric": energy.isNotNull(),
        "energy_non_negative": F.coalesce(energy >= 0, F.lit(False)),
        "sensors_numeric": sensors_ok,
        "arrived_on_time": F.coalesce(
            seconds_between("received_at", event_time) <= 3600, F.lit(False)),
    }


def rejected_rows(raw: DataFrame, seen: Observation, rules: dict[str, Column] | None = None) -> DataFrame:
    """Every raw row failing at least one rule, with the names it fails.

    ``seen`` counts rows and passes while the result is written, so the rules run
    once over one scan of the feed.  It stands between rules and filter, which
    also keeps the optimizer from copying the rules into the filter.
    """
    rules = rules or quality_rules()
    flags = [F.col(f"_passes.`{name}`") for name in rules]
    flagged = raw.withColumn("_passes", F.struct(*[expr.alias(name) for name, expr in rules.items()])).observe(
        seen, F.count(F.lit(1)).alias("rows"), *[F.count_if(f).alias(name) for name, f in zip(rules, flags)])
    failed = F.array_compact(F.array(*[F.when(~f, F.lit(name)) for name, f in zip(rules, flags)]))
    return (flagged.where(~functools.reduce(Column.__and__, flags))
            .withColumn("failed_rules", failed).drop("_passes"))


def quality_report(spark: SparkSession, seen: Observation, rules: dict[str, Column] | None = None) -> DataFrame:
    """Passed and failed row counts per rule, as ``seen`` counted them."""
    counts = seen.get
    return spark.createDataFrame([(name, counts[name], counts["rows"] - counts[name]) for name in rules or quality_rules()],
                                 "rule STRING, passed BIGINT, failed BIGINT")


# --------------------------------------------------------------------------
# Reports on the raw feed
# --------------------------------------------------------------------------

def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Readings delivered more than once, keyed by the raw text as given."""
    key = ["turbine_id", "timestamp", "msg_seq"]
    return (raw.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("source_file").alias("files"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("copies") > 1))


def late_arrivals(raw: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per UTC arrival day: rows, late rows, rows of unknown time, worst delay."""
    delay = seconds_between("received_at", parse_event_time("timestamp"))
    return (raw.select(utc_date("received_at").alias("arrival_date"), delay.alias("delay_s"))
            .groupBy("arrival_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("delay_s") > late_after_s).alias("late_rows"),
                 F.count_if(F.col("delay_s").isNull()).alias("unknown_time_rows"),
                 F.max("delay_s").alias("max_delay_s")))


def column_profile(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls, blanks, numeric and other texts, and numeric range per column.

    Each cell is parsed once, in a projection, and the profile is one
    aggregation over the parsed values, so the scan is read a single time.
    """
    columns = columns or [*RAW_SENSORS, "energy"]
    cells = raw.select(*[x for i, c in enumerate(columns) for x in (
        F.col(c).isNull().alias(f"n{i}"), (F.trim(F.col(c)) == "").alias(f"b{i}"),
        parse_double(c).alias(f"v{i}"))])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, _ in enumerate(columns):
        aggs += [F.count_if(F.col(f"n{i}")).alias(f"n{i}"),
                 F.count_if(F.col(f"b{i}")).alias(f"b{i}"),
                 F.count(f"v{i}").alias(f"k{i}"),
                 F.min(f"v{i}").alias(f"lo{i}"), F.max(f"v{i}").alias(f"hi{i}")]
    wide = cells.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                     F.col(f"n{i}").alias("nulls"), F.col(f"b{i}").alias("blanks"),
                     F.col(f"k{i}").alias("numeric"),
                     (F.col("_rows") - F.col(f"n{i}") - F.col(f"b{i}") - F.col(f"k{i}"))
                     .alias("other"),
                     F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
            for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*rows)))


def landing_inventory(raw: DataFrame, resend_suffix: str = "-resend.csv") -> DataFrame:
    """One row per landed file: rows, turbines, arrival window, re-send flag."""
    return (raw.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(normalize_id("turbine_id")).alias("turbines"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .withColumn("resent", F.col("source_file").endswith(resend_suffix)))


def preview(raw: DataFrame, n: int = 20) -> DataFrame:
    """A repeatable first page in arrival order (a top-n, not a full sort)."""
    order = ["received_at", "source_file", "turbine_id", "timestamp", "msg_seq", "energy"]
    return raw.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


# --------------------------------------------------------------------------
# Master-data checks
# --------------------------------------------------------------------------

def coordinate_problems(turbines: DataFrame) -> DataFrame:
    """Each turbine coordinate that is missing, a sentinel, not a number or out of range."""
    rows = turbines.select("turbine_id", "lat", "long").distinct()
    cells = rows.select("turbine_id", F.inline(F.array(
        F.struct(F.lit("lat").alias("column_name"), F.col("lat").alias("value"),
                 F.lit(90.0).alias("bound")),
        F.struct(F.lit("long").alias("column_name"), F.col("long").alias("value"),
                 F.lit(180.0).alias("bound")))))
    text = F.trim("value")
    number = parse_double("value")
    problem = (F.when(F.col("value").isNull() | (text == ""), F.lit("missing"))
               .when(F.upper(text) == "ERROR", F.lit("sentinel"))
               .when(number.isNull(), F.lit("unparseable"))
               .when(F.abs(number) > F.col("bound"), F.lit("out_of_range")))
    return (cells.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("turbine_id", "column_name", "value", "problem"))


def orphan_references(readings: DataFrame, status: DataFrame, part_lines: DataFrame,
                      changes: DataFrame, turbines: DataFrame) -> DataFrame:
    """Turbine ids used by other feeds but unknown to the master data.

    Each source is counted per id first, so the anti-join against the known
    ids works on one row per (source, id).
    """
    from fleetlake.operators.parts import parse_part_lines

    parsed_parts = parse_part_lines(part_lines).where("parsed")
    used = (readings.select(F.lit("readings").alias("source"), normalize_id("turbine_id").alias("id"))
            .unionByName(status.select(F.lit("status").alias("source"),
                                       normalize_id("turbine_id").alias("id")))
            .unionByName(parsed_parts.select(F.lit("parts").alias("source"),
                                             normalize_id("turbine_id").alias("id")))
            .unionByName(changes.select(F.lit("changes").alias("source"),
                                        normalize_id("turbine_id").alias("id"))))
    counts = (used.where(F.col("id").isNotNull()).groupBy("source", "id")
              .agg(F.count(F.lit(1)).alias("rows")))
    known = (turbines.select(normalize_id("turbine_id").alias("id"))
             .where(F.col("id").isNotNull()).distinct())
    return (counts.join(known, "id", "left_anti")
            .select("source", F.col("id").alias("turbine_id"), "rows"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating the same answers over the raw tables
# --------------------------------------------------------------------------

SILVER_READINGS_SQL = _q.CLEAN_READINGS_SQL

QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT coalesce(trim(turbine_id) <> '', false) AS id_present,
         {_q.event_time('timestamp')} IS NOT NULL AS time_valid,
         {_q.num('energy')} IS NOT NULL AS energy_numeric,
         coalesce({_q.num('energy')} >= 0, false) AS energy_non_negative,
         ({' AND '.join(f"{_q.num(s)} IS NOT NULL" for s in _q.SENSORS)}) AS sensors_numeric,
         coalesce(epoch_us(received_at) - epoch_us({_q.event_time('timestamp')}) <= 3600000000,
                  false) AS arrived_on_time
  FROM turbine_readings)
SELECT rule, passed, total - passed AS failed FROM (
  SELECT count(*) AS total, count_if(id_present) AS id_present, count_if(time_valid) AS time_valid,
         count_if(energy_numeric) AS energy_numeric,
         count_if(energy_non_negative) AS energy_non_negative,
         count_if(sensors_numeric) AS sensors_numeric, count_if(arrived_on_time) AS arrived_on_time
  FROM r) c
UNPIVOT (passed FOR rule IN (id_present, time_valid, energy_numeric, energy_non_negative,
                             sensors_numeric, arrived_on_time))
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT turbine_id, timestamp, msg_seq, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM turbine_readings GROUP BY turbine_id, timestamp, msg_seq HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT CAST(received_at AS DATE) AS arrival_date, count(*) AS rows,
       count_if(delay_s > 3600) AS late_rows, count_if(delay_s IS NULL) AS unknown_time_rows,
       max(delay_s) AS max_delay_s
FROM (SELECT received_at,
             (epoch_us(received_at) - epoch_us({_q.event_time('timestamp')})) / 1e6 AS delay_s
      FROM turbine_readings) r
GROUP BY 1
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count(*) AS rows, count_if({c} IS NULL) AS nulls,
       count_if(trim({c}) = '') AS blanks, count_if({_q.num(c)} IS NOT NULL) AS numeric,
       count(*) - count_if({c} IS NULL) - count_if(trim({c}) = '')
         - count_if({_q.num(c)} IS NOT NULL) AS other,
       min({_q.num(c)}) AS min_value, max({_q.num(c)}) AS max_value
FROM turbine_readings""" for c in [*_q.SENSORS, "energy"])

LANDING_INVENTORY_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT nullif(lower(trim(turbine_id)), '')) AS turbines,
       min(received_at) AS first_received, max(received_at) AS last_received,
       ends_with(source_file, '-resend.csv') AS resent
FROM turbine_readings GROUP BY source_file
"""

PREVIEW_SQL = """
SELECT * FROM turbine_readings
ORDER BY received_at NULLS FIRST, source_file NULLS FIRST, turbine_id NULLS FIRST,
         timestamp NULLS FIRST, msg_seq NULLS FIRST, energy NULLS FIRST
LIMIT 20
"""

COORDINATE_PROBLEMS_SQL = f"""
WITH t AS (SELECT DISTINCT turbine_id, lat, long FROM turbines),
cells AS (
  SELECT turbine_id, 'lat' AS column_name, lat AS value, 90.0 AS bound FROM t
  UNION ALL SELECT turbine_id, 'long', long, 180.0 FROM t),
checked AS (
  SELECT turbine_id, column_name, value,
         CASE WHEN value IS NULL OR trim(value) = '' THEN 'missing'
              WHEN upper(trim(value)) = 'ERROR' THEN 'sentinel'
              WHEN {_q.num('value')} IS NULL THEN 'unparseable'
              WHEN abs({_q.num('value')}) > bound THEN 'out_of_range' END AS problem
  FROM cells)
SELECT * FROM checked WHERE problem IS NOT NULL
"""

ORPHAN_TURBINE_REFERENCES_SQL = f"""
WITH used AS (
  SELECT 'readings' AS source, nullif(lower(trim(turbine_id)), '') AS id FROM turbine_readings
  UNION ALL SELECT 'status', nullif(lower(trim(turbine_id)), '') FROM turbine_status
  UNION ALL SELECT 'parts', nullif(lower(trim(turbine_id)), '') FROM ({PARSED_PARTS_SQL}) p
  UNION ALL SELECT 'changes', nullif(lower(trim(turbine_id)), '') FROM turbine_changes),
known AS (SELECT DISTINCT nullif(lower(trim(turbine_id)), '') AS id FROM turbines)
SELECT source, id AS turbine_id, count(*) AS rows FROM used
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM known WHERE id IS NOT NULL)
GROUP BY 1, 2
"""

"""Turbine status history: clean intervals, point-in-time lookups and reliability.

Status labels are intervals ``[valid_from, valid_to)`` per turbine, open
while ``valid_to`` is NULL.  Looking up the status valid at a reading's time
is a range join; the intervals are first flattened into disjoint segments,
and the lookup is an equi-join on (turbine, day) with each segment copied
into the days it covers, so a busy turbine's readings spread over many
tasks, no cross product is formed, and each reading meets one segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import sql_text as _q
from fleetlake.functions.parse import normalize_id
from fleetlake.functions.time import MICROS_PER_DAY, hours_between, utc_timestamp
from fleetlake.operators.fleet import turbine_dim

WINDOW_START = "2025-03-01 00:00:00"
WINDOW_END = "2025-03-31 00:00:00"


def status_history_clean(status: DataFrame) -> DataFrame:
    """One interval per (turbine, valid_from); the latest label wins.

    Ties on ``labelled_at`` prefer an analyst label over a rule, then the
    smaller status text.  The choice is a min over a struct, so it is a
    partial aggregation with no sort of whole groups.
    """
    source_rank = (F.when(F.lower(F.trim("label_source")) == "analyst", 0)
                   .when(F.lower(F.trim("label_source")) == "rule", 1).otherwise(2))
    pick = F.min(F.struct(
        (-F.unix_micros("labelled_at")).alias("_newest"), source_rank.alias("_src"),
        F.lower(F.trim("status")).alias("status"), F.col("valid_to"),
        F.col("labelled_at"))).alias("_p")
    return (status.withColumn("turbine_id", normalize_id("turbine_id"))
            .groupBy("turbine_id", "valid_from").agg(pick)
            .select("turbine_id", "valid_from", F.col("_p.valid_to").alias("valid_to"),
                    F.col("_p.status").alias("status"),
                    F.col("_p.labelled_at").alias("labelled_at")))


def _days(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / MICROS_PER_DAY)


def status_segments(intervals: DataFrame, key: str = "turbine_id") -> tuple[DataFrame, DataFrame]:
    """The status timeline as disjoint segments ``[_start, _end)`` with ``_day``, and the open ends.

    Labels may overlap; at any instant the containing interval with the latest
    ``valid_from`` wins, and between two consecutive bounds that can't change.
    Each day is swept on its own: its bounds meet only the intervals that touch
    the day, however long a turbine's history is.  From a turbine's last bound on
    the latest open interval holds, in a row of the second result.
    """
    iv = intervals.where(F.col(key).isNotNull()).select(key, "valid_from", "valid_to", "status")
    last = iv.groupBy(key).agg(F.max(F.greatest("valid_from", "valid_to")).alias("_last"))
    touched = iv.join(last, key).withColumn("_day", F.explode(F.sequence(
        _days(F.col("valid_from")), _days(F.greatest(F.col("valid_from"), F.coalesce("valid_to", "_last"))))))
    midnight = F.timestamp_micros(F.col("_day") * MICROS_PER_DAY)
    bounds = (touched.select(key, "_day", "_last", F.explode(F.array(midnight, "valid_from", "valid_to")).alias("_start"))
              .where((_days(F.col("_start")) == F.col("_day")) & (F.col("_start") < F.col("_last"))).distinct())
    next_start = F.lead("_start").over(Window.partitionBy(key, "_day").orderBy("_start"))
    next_day = F.timestamp_micros((F.col("_day") + 1) * MICROS_PER_DAY)
    segments = bounds.select(key, "_day", "_start", F.coalesce(next_start, F.least(next_day, F.col("_last"))).alias("_end"))
    covering = ((F.col("valid_from") <= F.col("_start"))
                & (F.col("valid_to").isNull() | (F.col("_start") < F.col("valid_to"))))
    closed = (segments.join(touched.drop("_last"), [key, "_day"]).where(covering)
              .groupBy(key, "_day", "_start", "_end").agg(F.max_by("status", "valid_from").alias("_status")))
    opened = (iv.where(F.col("valid_to").isNull()).groupBy(key)
              .agg(F.max_by("status", "valid_from").alias("_open_status")).join(last, key))
    return closed, opened


def status_at(points: DataFrame, intervals: DataFrame, point_ts: str = "ts",
              key: str = "turbine_id") -> DataFrame:
    """Each point with the status of the interval containing it (latest start wins).

    The intervals are first turned into disjoint segments within days, so a point
    meets at most one segment and no regrouping of the points is needed.  The open
    end a key may have is joined on the key alone.  Both are left joins that keep
    every point exactly once.
    """
    closed, opened = status_segments(intervals, key)
    closed, opened = closed.withColumnRenamed(key, "_ck"), opened.withColumnRenamed(key, "_ok")
    p = points.withColumn("_at", _days(F.col(point_ts)))
    in_closed = ((F.col(key) == F.col("_ck")) & (F.col("_at") == F.col("_day"))
                 & (F.col("_start") <= F.col(point_ts)) & (F.col(point_ts) < F.col("_end")))
    in_open = (F.col(key) == F.col("_ok")) & (F.col("_last") <= F.col(point_ts))
    return (p.join(closed, in_closed, "left").join(opened, in_open, "left")
            .select(*points.columns, F.coalesce("_status", "_open_status").alias("status")))


def readings_with_status(clean: DataFrame, intervals: DataFrame) -> DataFrame:
    """Every clean reading with the turbine status valid at its time."""
    readings = clean.select("turbine_id", "ts", "msg_seq", "energy", "sensor_e")
    return status_at(readings, intervals)


def faulty_hours(intervals: DataFrame, open_end: str = WINDOW_END) -> Column:
    """Hours of faulty intervals; an open interval ends at ``open_end``."""
    end = F.coalesce(F.col("valid_to"), utc_timestamp(open_end))
    return F.sum(F.when(F.col("status") == "faulty", hours_between(end, "valid_from")))


def fleet_status(turbines: DataFrame, intervals: DataFrame, clean: DataFrame,
                 open_end: str = WINDOW_END) -> DataFrame:
    """One row per known turbine: latest status, faulty hours, energy, last reading."""
    dim = turbine_dim(turbines).select("turbine_id", "model", "country")
    status = (intervals.groupBy("turbine_id")
              .agg(F.max_by("status", "valid_from").alias("latest_status"),
                   faulty_hours(intervals, open_end).alias("faulty_hours")))
    energy = (clean.groupBy("turbine_id")
              .agg(F.sum("energy").alias("energy_total"), F.max("ts").alias("last_reading")))
    return (dim.join(status, "turbine_id", "left").join(energy, "turbine_id", "left")
            .select("turbine_id", "model", "country", "latest_status",
                    F.coalesce("faulty_hours", F.lit(0.0)).alias("faulty_hours"),
                    "energy_total", "last_reading"))


def turbine_reliability(intervals: DataFrame, start: str = WINDOW_START,
                        end: str = WINDOW_END) -> DataFrame:
    """Per turbine: faults, faulty hours clipped to the window, and MTBF in hours."""
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    s = F.greatest(F.col("valid_from"), lo)
    e = F.least(F.coalesce(F.col("valid_to"), hi), hi)
    clipped = F.greatest(hours_between(e, s), F.lit(0.0))
    faulty = F.col("status") == "faulty"
    window_hours = hours_between(hi, lo)
    out = (intervals.groupBy("turbine_id")
           .agg(F.count_if(faulty).alias("faults"),
                F.coalesce(F.sum(F.when(faulty, clipped)), F.lit(0.0)).alias("faulty_hours")))
    return out.withColumn("mtbf_hours", F.when(
        F.col("faults") > 0, (window_hours - F.col("faulty_hours")) / F.col("faults")))


def fault_precursor_stats(intervals: DataFrame, clean: DataFrame, lookback_h: int = 24
                          ) -> DataFrame:
    """Per fault: readings and mean sensor E in the hours before it, and the baseline.

    The readings are read once.  Each counts for its turbine's baseline (a NULL
    fault) and for the faults it precedes, which its day lists.
    """
    faults = (intervals.where(F.col("status") == "faulty")
              .select("turbine_id", F.col("valid_from").alias("fault_start")).distinct())
    lookback_us = lookback_h * 3_600 * 1_000_000
    by_day = (faults.withColumn("_day", F.explode(F.sequence(
                  F.floor((F.unix_micros("fault_start") - lookback_us) / MICROS_PER_DAY), _days(F.col("fault_start")))))
              .groupBy("turbine_id", "_day").agg(F.collect_list("fault_start").alias("_faults")))
    preceded = F.filter("_faults", lambda f: (F.unix_micros("ts") >= F.unix_micros(f) - lookback_us) & (F.col("ts") < f))
    baseline = F.array(F.lit(None).cast("timestamp"))
    readings = (clean.select("turbine_id", "ts", "sensor_e", _days(F.col("ts")).alias("_day"))
                .join(by_day, ["turbine_id", "_day"], "left")
                .select("turbine_id", F.explode(F.concat(baseline, F.coalesce(preceded, F.array().cast("array<timestamp>"))))
                        .alias("fault_start"), "sensor_e", F.lit(1).alias("_n")))
    unseen = faults.select("turbine_id", "fault_start", F.lit(None).cast("double").alias("sensor_e"), F.lit(0).alias("_n"))
    means = (readings.unionByName(unseen).groupBy("turbine_id", "fault_start")
             .agg(F.sum("_n").alias("pre_readings"), F.avg("sensor_e").alias("pre_sensor_e_avg")))
    of_turbine = F.max(F.when(F.col("fault_start").isNull(), F.col("pre_sensor_e_avg"))).over(Window.partitionBy("turbine_id"))
    return (means.withColumn("baseline_sensor_e_avg", of_turbine).where(F.col("fault_start").isNotNull())
            .select("turbine_id", "fault_start", "pre_readings", "pre_sensor_e_avg", "baseline_sensor_e_avg"))


# Reference SQL (DuckDB dialect) stating the same answers over the raw tables.

STATUS_HISTORY_CLEAN_SQL = _q.CLEAN_STATUS_SQL

READINGS_WITH_STATUS_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL}), st AS ({_q.CLEAN_STATUS_SQL})
SELECT c.turbine_id, c.ts, c.msg_seq, c.energy, c.sensor_e,
       arg_max(s.status, s.valid_from) AS status
FROM clean c LEFT JOIN st s
  ON c.turbine_id = s.turbine_id AND s.valid_from <= c.ts
     AND (s.valid_to IS NULL OR c.ts < s.valid_to)
GROUP BY c.turbine_id, c.ts, c.msg_seq, c.energy, c.sensor_e
"""

FLEET_STATUS_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL}), st AS ({_q.CLEAN_STATUS_SQL}),
dim AS ({_q.TURBINE_DIM_SQL}),
status AS (
  SELECT turbine_id, arg_max(status, valid_from) AS latest_status,
         sum(CASE WHEN status = 'faulty' THEN
               (epoch_us(coalesce(valid_to, TIMESTAMP '2025-03-31 00:00:00'))
                - epoch_us(valid_from)) / 3.6e9 END) AS faulty_hours
  FROM st GROUP BY turbine_id),
energy AS (SELECT turbine_id, sum(energy) AS energy_total, max(ts) AS last_reading
           FROM clean GROUP BY turbine_id)
SELECT d.turbine_id, d.model, d.country, s.latest_status,
       coalesce(s.faulty_hours, 0.0) AS faulty_hours, e.energy_total, e.last_reading
FROM dim d LEFT JOIN status s ON d.turbine_id = s.turbine_id
LEFT JOIN energy e ON d.turbine_id = e.turbine_id
"""

TURBINE_RELIABILITY_SQL = f"""
WITH st AS ({_q.CLEAN_STATUS_SQL}),
clipped AS (
  SELECT turbine_id, status = 'faulty' AS faulty,
         greatest((epoch_us(least(coalesce(valid_to, TIMESTAMP '2025-03-31 00:00:00'),
                                  TIMESTAMP '2025-03-31 00:00:00'))
                   - epoch_us(greatest(valid_from, TIMESTAMP '2025-03-01 00:00:00'))) / 3.6e9,
                  0.0) AS hours
  FROM st)
SELECT turbine_id, count_if(faulty) AS faults,
       coalesce(sum(CASE WHEN faulty THEN hours END), 0.0) AS faulty_hours,
       CASE WHEN count_if(faulty) > 0
            THEN (720 - coalesce(sum(CASE WHEN faulty THEN hours END), 0.0)) / count_if(faulty)
       END AS mtbf_hours
FROM clipped GROUP BY turbine_id
"""

FAULT_PRECURSOR_STATS_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL}), st AS ({_q.CLEAN_STATUS_SQL}),
faults AS (SELECT DISTINCT turbine_id, valid_from AS fault_start FROM st WHERE status = 'faulty'),
pre AS (
  SELECT f.turbine_id, f.fault_start, count(c.ts) AS pre_readings,
         avg(c.sensor_e) AS pre_sensor_e_avg
  FROM faults f LEFT JOIN clean c
    ON c.turbine_id = f.turbine_id AND c.ts < f.fault_start
       AND epoch_us(c.ts) >= epoch_us(f.fault_start) - 86400000000
  GROUP BY 1, 2),
base AS (SELECT turbine_id, avg(sensor_e) AS baseline_sensor_e_avg FROM clean GROUP BY 1)
SELECT p.turbine_id, p.fault_start, p.pre_readings, p.pre_sensor_e_avg, b.baseline_sensor_e_avg
FROM pre p LEFT JOIN base b ON p.turbine_id = b.turbine_id
"""

"""Building blocks for the reference SQL kept beside each query.

Each query that has an exact answer also carries a plain SQL statement over
the input tables (DuckDB dialect) stating that answer independently of the
Spark code.  The tests run both and compare.  These helpers spell the
parsing rules once, so every reference statement reads text the same way
the library does.
"""

from __future__ import annotations

DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
EVENT_TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"


def num(c: str) -> str:
    """Trimmed decimal text as DOUBLE, else NULL."""
    v = f"TRY_CAST(trim({c}) AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match(trim({c}), '{DECIMAL_PATTERN}') AND isfinite({v}) "
            f"THEN {v} END)")


def exact(c: str) -> str:
    """Trimmed decimal text as an exact DECIMAL(38,12), else NULL."""
    return f"CAST({num(c)} AS DECIMAL(38,12))"


def event_time(c: str) -> str:
    """Event-time text read as a (UTC) timestamp when exactly yyyy-MM-dd HH:mm:ss.SSS."""
    return (f"(CASE WHEN regexp_full_match({c}, '{EVENT_TIME_PATTERN}') "
            f"THEN TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S.%g') END)")


def norm_id(c: str) -> str:
    return f"nullif(lower(trim({c})), '')"


SENSORS = ["sensor_A", "sensor_B", "sensor_C", "sensor_D", "sensor_E", "sensor_F"]

CLEAN_READINGS_SQL = f"""
SELECT turbine_id, ts, sensor_a, sensor_b, sensor_c, sensor_d, sensor_e, sensor_f, energy,
       msg_seq, source_file, received_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY turbine_id, ts, msg_seq
           ORDER BY received_at, source_file,
                    {', '.join(f"raw_{s} NULLS FIRST" for s in [*SENSORS, 'energy'])}) AS copy_no
  FROM (
    SELECT {norm_id('turbine_id')} AS turbine_id, {event_time('timestamp')} AS ts,
           {', '.join(f"{num(s)} AS {s.lower()}" for s in SENSORS)},
           {num('energy')} AS energy, msg_seq, source_file, received_at,
           {', '.join(f"{s} AS raw_{s}" for s in [*SENSORS, 'energy'])}
    FROM turbine_readings) typed
  WHERE turbine_id IS NOT NULL AND ts IS NOT NULL) picked
WHERE copy_no = 1
"""

TURBINE_DIM_SQL = """
SELECT turbine_id, min(model) AS model, min(site) AS site, min(country) AS country,
       min(lat) AS lat, min(long) AS long, min(rated_kw) AS rated_kw
FROM (SELECT nullif(lower(trim(turbine_id)), '') AS turbine_id, model, site, country, lat, long,
             rated_kw FROM turbines) t
WHERE turbine_id IS NOT NULL
GROUP BY turbine_id
"""

CLEAN_STATUS_SQL = """
SELECT turbine_id, valid_from, valid_to, status, labelled_at
FROM (
  SELECT nullif(lower(trim(turbine_id)), '') AS turbine_id, valid_from, valid_to,
         lower(trim(status)) AS status, labelled_at,
         row_number() OVER (
           PARTITION BY nullif(lower(trim(turbine_id)), ''), valid_from
           ORDER BY labelled_at DESC,
                    CASE lower(trim(label_source)) WHEN 'analyst' THEN 0 WHEN 'rule' THEN 1
                         ELSE 2 END,
                    lower(trim(status))) AS pick
  FROM turbine_status) s
WHERE pick = 1
"""

NORMALIZED_GRANTS_SQL = """
SELECT lower(trim(principal)) AS principal, upper(trim(privilege)) AS privilege,
       upper(trim(object_type)) AS object_type, lower(object_name) AS object_name
FROM access_grants
"""

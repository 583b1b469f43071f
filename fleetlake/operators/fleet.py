"""Fleet analytics over the clean readings and the turbine master data.

Inputs are the clean readings of :func:`fleetlake.operators.cleaning.clean_readings`
and the turbine master data.  Readings are aggregated per turbine (or per
turbine and period) before they meet the turbine table, so joins work on
small pre-aggregated rows and partial aggregation absorbs a hot turbine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.parse import normalize_id, normalize_upper, parse_double, seconds_between
from fleetlake.functions import sql_text as _q
from fleetlake.functions.time import utc_date, utc_floor, utc_hour
from fleetlake.operators.ordered import lag_within, runs_of, trailing_range

LOW_ENERGY = 0.0029


def turbine_dim(turbines: DataFrame) -> DataFrame:
    """One row per normalized turbine id, with the master-data attributes.

    Repeated rows collapse; should two spellings of one id ever disagree,
    the smallest attribute tuple is kept, so the choice is repeatable.
    """
    attrs = ["model", "site", "country", "lat", "long", "rated_kw", "commissioned"]
    present = [a for a in attrs if a in turbines.columns]
    best = F.min(F.struct(*[F.col(a) for a in present])).alias("_a")
    return (turbines.select(normalize_id("turbine_id").alias("turbine_id"), *present)
            .where(F.col("turbine_id").isNotNull())
            .groupBy("turbine_id").agg(best)
            .select("turbine_id", *[F.col("_a")[a].alias(a) for a in present]))


def hourly_energy_rollup(clean: DataFrame) -> DataFrame:
    """Per turbine and UTC hour: readings, energy sum/avg/min/max, mean sensor E."""
    return (clean.groupBy("turbine_id", utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum("energy").alias("energy_sum"),
                 F.avg("energy").alias("energy_avg"),
                 F.min("energy").alias("energy_min"),
                 F.max("energy").alias("energy_max"),
                 F.avg("sensor_e").alias("sensor_e_avg")))


def daily_fleet_kpis(clean: DataFrame, turbines: DataFrame,
                     low_energy: float = LOW_ENERGY) -> DataFrame:
    """Per UTC day and country: reporting turbines, readings, energy, low readings."""
    per_turbine_day = (clean.groupBy(utc_date("ts").alias("day"), "turbine_id")
                       .agg(F.count(F.lit(1)).alias("readings"),
                            F.sum("energy").alias("energy_sum"),
                            F.count_if(F.col("energy") < low_energy).alias("low")))
    countries = turbine_dim(turbines).select("turbine_id",
                                             normalize_upper("country").alias("country"))
    return (per_turbine_day.join(countries, "turbine_id", "left")
            .groupBy("day", "country")
            .agg(F.count(F.lit(1)).alias("turbines_reporting"),
                 F.sum("readings").alias("readings"),
                 F.sum("energy_sum").alias("energy_sum"),
                 F.sum("low").alias("low_energy_readings")))


def energy_by_model(clean: DataFrame, turbines: DataFrame) -> DataFrame:
    """Per model: turbines, joined readings, mean energy and mean energy per MW."""
    per_turbine = (clean.groupBy("turbine_id")
                   .agg(F.count(F.lit(1)).alias("readings"),
                        F.sum("energy").alias("e_sum"),
                        F.count("energy").alias("e_n")))
    dim = turbine_dim(turbines).select("turbine_id", "model", "rated_kw")
    mw = F.col("rated_kw") / 1000.0
    usable = F.col("rated_kw").isNotNull() & (F.col("rated_kw") != 0)
    joined = dim.join(per_turbine, "turbine_id", "left")
    return (joined.groupBy("model")
            .agg(F.count(F.lit(1)).alias("turbines"),
                 F.coalesce(F.sum("readings"), F.lit(0)).cast("bigint").alias("readings"),
                 (F.sum("e_sum") / F.sum("e_n")).alias("avg_energy"),
                 (F.sum(F.when(usable, F.col("e_sum") / mw))
                  / F.sum(F.when(usable, F.col("e_n")))).alias("avg_energy_per_mw")))


def rolling_energy_mean(clean: DataFrame, range_s: int = 3600) -> DataFrame:
    """Each reading with its turbine's readings in the trailing ``range_s`` seconds."""
    base = clean.select("turbine_id", "ts", "msg_seq", "energy")
    out = trailing_range(base, ["turbine_id"], "ts", range_s,
                         {"rolling_count": F.count(F.lit(1)),
                          "rolling_avg_energy": F.avg("energy")})
    return out.select("turbine_id", "ts", "msg_seq", "energy", "rolling_count",
                      "rolling_avg_energy")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rank", spread: int = 64, spread_by: str | None = None
                    ) -> DataFrame:
    """The first ``k`` rows per group under ``order``, numbered 1..k.

    Each group is first cut to its top ``k`` within ``spread`` hash slices,
    so no task ever sorts a whole large group; the final ranking sees at
    most ``k * spread`` rows per group.
    """
    slice_col = F.abs(F.hash(F.col(spread_by or df.columns[0]))) % spread
    local = (df.withColumn("_slice", slice_col)
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy(*group, "_slice").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_slice"))
    final = Window.partitionBy(*group).orderBy(*order)
    return local.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)


def top_turbines_per_country(clean: DataFrame, turbines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` turbines with most total energy per country (ties by id)."""
    per_turbine = (clean.groupBy("turbine_id")
                   .agg(F.coalesce(F.sum("energy"), F.lit(0.0)).alias("energy_total")))
    dim = turbine_dim(turbines).select("turbine_id", normalize_upper("country").alias("country"))
    ranked = top_k_per_group(per_turbine.join(dim, "turbine_id", "inner"), ["country"],
                             [F.desc("energy_total"), F.asc("turbine_id")], k,
                             spread_by="turbine_id")
    return ranked.select("country", F.col("rank").cast("int"), "turbine_id", "energy_total")


def reading_gaps(clean: DataFrame, min_gap_s: float = 900.0) -> DataFrame:
    """Silences longer than ``min_gap_s`` between a turbine's consecutive readings."""
    base = clean.select("turbine_id", "ts")
    paired = lag_within(base, ["turbine_id"], ["ts"], ["ts"], utc_floor("ts", 86_400))
    gaps = paired.select("turbine_id", F.col("prev_ts").alias("gap_start"),
                         F.col("ts").alias("gap_end"),
                         seconds_between("ts", "prev_ts").alias("gap_s"))
    return gaps.where(F.col("gap_s") > min_gap_s)


def downtime_sessions(clean: DataFrame, min_readings: int = 3,
                      low_energy: float = LOW_ENERGY) -> DataFrame:
    """Maximal runs of consecutive low-energy readings of a turbine."""
    base = clean.select("turbine_id", "ts", "msg_seq", "energy")
    low = F.col("energy").isNotNull() & (F.col("energy") < low_energy)
    runs = runs_of(base, ["turbine_id"], ["ts", "msg_seq"], low, utc_floor("ts", 86_400))
    return (runs.groupBy("turbine_id", "run_id")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("readings"))
            .where(F.col("readings") >= min_readings)
            .select("turbine_id", "start_ts", "end_ts", "readings",
                    seconds_between("end_ts", "start_ts").alias("duration_s")))


def sensor_energy_correlation(clean: DataFrame, x: str = "sensor_e", y: str = "energy"
                              ) -> DataFrame:
    """Per turbine: pairs with both values, and their sample Pearson correlation.

    Built from the sample covariance and variances, so a zero variance
    gives NULL instead of a division error.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
    stats = clean.groupBy("turbine_id").agg(
        F.count_if(both).alias("pairs"),
        F.covar_samp(xv, yv).alias("_cov"),
        F.var_samp(xv).alias("_vx"),
        F.var_samp(yv).alias("_vy"))
    ok = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    corr = F.when(ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return stats.select("turbine_id", "pairs",
                        F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)).alias("corr"))


def energy_histogram(clean: DataFrame, width: float = 0.05) -> DataFrame:
    """Counts of energy in fixed-width bins; bin 0 is [0, width)."""
    b = F.floor(F.col("energy") / width).cast("int")
    return (clean.where(F.col("energy").isNotNull()).groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("readings"))
            .select("bin", (F.col("bin") * width).alias("lower"), "readings"))


def sensor_anomalies(clean: DataFrame, column: str = "sensor_e", k: float = 3.0) -> DataFrame:
    """Readings more than ``k`` sample standard deviations from their turbine's mean."""
    stats = clean.groupBy("turbine_id").agg(F.avg(column).alias("mean"),
                                            F.stddev_samp(column).alias("stddev"))
    stats = stats.where(F.col("stddev") > 0)
    joined = clean.select("turbine_id", "ts", "msg_seq", F.col(column).alias("value")).join(
        stats, "turbine_id", "inner")
    return (joined.where(F.abs(F.col("value") - F.col("mean")) > k * F.col("stddev"))
            .withColumn("z", (F.col("value") - F.col("mean")) / F.col("stddev")))


def energy_quantiles_approx(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of energy per turbine.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so a hot turbine costs no more memory than any other.
    """
    q = F.percentile_approx("energy", [0.5, 0.95], accuracy)
    return (clean.where(F.col("energy").isNotNull()).groupBy("turbine_id")
            .agg(F.count(F.lit(1)).alias("values"), q.alias("_q"))
            .select("turbine_id", "values", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))


def distinct_turbines_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: an HLL estimate of reporting turbines and the exact reading count."""
    return (clean.groupBy(utc_date("ts").alias("day"))
            .agg(F.approx_count_distinct("turbine_id", rsd).alias("turbines"),
                 F.count(F.lit(1)).alias("readings")))


def drop_sentinel_coordinates(turbines: DataFrame, sentinel: str = "ERROR") -> DataFrame:
    """Rows whose lat and long are both present and not exactly the sentinel.

    The comparison is case-sensitive and untrimmed; a NULL coordinate also
    drops the row.
    """
    return turbines.where((F.col("lat") != sentinel) & (F.col("long") != sentinel))


def typed_coordinates(turbines: DataFrame) -> DataFrame:
    """lat and long trimmed and parsed to DOUBLE; other text becomes NULL."""
    return turbines.withColumns({"lat": parse_double("lat"), "long": parse_double("long")})


# Reference SQL (DuckDB dialect) stating the same answers over the raw tables.

HOURLY_ENERGY_ROLLUP_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL})
SELECT turbine_id, date_trunc('hour', ts) AS hour, count(*) AS readings, sum(energy) AS energy_sum,
       avg(energy) AS energy_avg, min(energy) AS energy_min, max(energy) AS energy_max,
       avg(sensor_e) AS sensor_e_avg
FROM clean GROUP BY 1, 2
"""

DAILY_FLEET_KPIS_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL}), dim AS ({_q.TURBINE_DIM_SQL})
SELECT CAST(c.ts AS DATE) AS day, upper(trim(d.country)) AS country,
       count(DISTINCT c.turbine_id) AS turbines_reporting, count(*) AS readings,
       sum(c.energy) AS energy_sum, count_if(c.energy < 0.0029) AS low_energy_readings
FROM clean c LEFT JOIN dim d ON c.turbine_id = d.turbine_id
GROUP BY 1, 2
"""

ENERGY_BY_MODEL_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL}), dim AS ({_q.TURBINE_DIM_SQL}),
joined AS (SELECT d.model, d.turbine_id, d.rated_kw, c.energy, c.ts
           FROM dim d LEFT JOIN clean c ON c.turbine_id = d.turbine_id)
SELECT model, count(DISTINCT turbine_id) AS turbines, count(ts) AS readings,
       avg(energy) AS avg_energy,
       avg(CASE WHEN rated_kw IS NOT NULL AND rated_kw <> 0 THEN energy / (rated_kw / 1000.0) END)
         AS avg_energy_per_mw
FROM joined GROUP BY model
"""

ROLLING_ENERGY_MEAN_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL})
SELECT turbine_id, ts, msg_seq, energy,
       count(*) OVER w AS rolling_count, avg(energy) OVER w AS rolling_avg_energy
FROM clean
WINDOW w AS (PARTITION BY turbine_id ORDER BY epoch_us(ts)
             RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
"""

TOP_TURBINES_PER_COUNTRY_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL}), dim AS ({_q.TURBINE_DIM_SQL}),
totals AS (SELECT c.turbine_id, upper(trim(d.country)) AS country,
                  coalesce(sum(c.energy), 0.0) AS energy_total
           FROM clean c JOIN dim d ON c.turbine_id = d.turbine_id GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY country
                          ORDER BY energy_total DESC, turbine_id) AS INTEGER) AS rank FROM totals)
SELECT country, rank, turbine_id, energy_total FROM ranked WHERE rank <= 3
"""

READING_GAPS_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL}),
paired AS (SELECT turbine_id, lag(ts) OVER (PARTITION BY turbine_id ORDER BY ts) AS gap_start,
                  ts AS gap_end FROM clean)
SELECT turbine_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM paired WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 900
"""

DOWNTIME_SESSIONS_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL}),
marked AS (SELECT turbine_id, ts, coalesce(energy < 0.0029, false) AS low,
                  sum(CASE WHEN coalesce(energy < 0.0029, false) THEN 0 ELSE 1 END)
                    OVER (PARTITION BY turbine_id ORDER BY ts, msg_seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
           FROM clean)
SELECT turbine_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s
FROM marked WHERE low GROUP BY turbine_id, run_id HAVING count(*) >= 3
"""

SENSOR_ENERGY_CORRELATION_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL}),
pairs AS (SELECT turbine_id,
                 CASE WHEN sensor_e IS NOT NULL AND energy IS NOT NULL THEN sensor_e END AS x,
                 CASE WHEN sensor_e IS NOT NULL AND energy IS NOT NULL THEN energy END AS y
          FROM clean)
SELECT turbine_id, count(x) AS pairs,
       CASE WHEN count(x) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0
            THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS corr
FROM pairs GROUP BY turbine_id
"""

ENERGY_HISTOGRAM_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL})
SELECT CAST(floor(energy / 0.05) AS INTEGER) AS bin, CAST(floor(energy / 0.05) AS INTEGER) * 0.05
       AS lower, count(*) AS readings
FROM clean WHERE energy IS NOT NULL GROUP BY 1
"""

SENSOR_ANOMALIES_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL}),
stats AS (SELECT turbine_id, avg(sensor_e) AS mean, stddev_samp(sensor_e) AS stddev
          FROM clean GROUP BY turbine_id)
SELECT c.turbine_id, c.ts, c.msg_seq, c.sensor_e AS value, s.mean, s.stddev,
       (c.sensor_e - s.mean) / s.stddev AS z
FROM clean c JOIN stats s ON c.turbine_id = s.turbine_id
WHERE c.sensor_e IS NOT NULL AND s.stddev > 0 AND abs(c.sensor_e - s.mean) > 3 * s.stddev
"""

ENERGY_QUANTILE_COUNTS_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL})
SELECT turbine_id, count(*) AS values FROM clean WHERE energy IS NOT NULL GROUP BY turbine_id
"""

LAND_TURBINES_SILVER_SQL = f"""
SELECT turbine_id, model, site, country, {_q.num('lat')} AS lat, {_q.num('long')} AS long,
       rated_kw, commissioned
FROM turbines WHERE lat <> 'ERROR' AND long <> 'ERROR'
"""

"""Failure prediction: a daily training set and a next-day fault risk model.

The training set is one row per turbine and UTC day with sensor statistics,
turbine metadata, the status at the day's start and a label telling whether
a fault begins the next day.  The model is an MLlib random forest trained
on earlier days; training and scoring run on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlake.functions import sql_text as _q
from fleetlake.functions.time import date_start, utc_date
from fleetlake.operators.fleet import turbine_dim
from fleetlake.operators.status import status_at

FEATURES = ["readings", "energy_avg", "sensor_e_avg", "sensor_e_max", "sensor_d_std",
            "rated_kw", "was_faulty", "sensor_e_lift", "sensor_e_max_lift", "sensor_e_rise",
            "sensor_e_max_rise"]


def failure_training_set(clean: DataFrame, intervals: DataFrame, turbines: DataFrame
                         ) -> DataFrame:
    """Daily features per turbine, status at day start and the next-day fault label."""
    daily = (clean.groupBy("turbine_id", utc_date("ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("readings"),
                  F.avg("energy").alias("energy_avg"),
                  F.avg("sensor_e").alias("sensor_e_avg"),
                  F.max("sensor_e").alias("sensor_e_max"),
                  F.stddev_samp("sensor_d").alias("sensor_d_std")))
    dim = turbine_dim(turbines).select("turbine_id", "model", "rated_kw")
    daily = status_at(daily.withColumn("day_start", date_start("day")), intervals, point_ts="day_start")
    faults_next = (intervals.where(F.col("status") == "faulty")
                   .select("turbine_id", F.date_sub(utc_date("valid_from"), 1).alias("day"))
                   .distinct().withColumn("fails_next_day", F.lit(1)))
    return (daily.join(dim, "turbine_id", "left")
            .join(faults_next, ["turbine_id", "day"], "left")
            .select("turbine_id", "day", "readings", "energy_avg", "sensor_e_avg",
                    "sensor_e_max", "sensor_d_std", "model", "rated_kw", F.col("status").alias("status_at_start"),
                    F.coalesce("fails_next_day", F.lit(0)).cast("int").alias("fails_next_day")))


def model_features(training: DataFrame) -> DataFrame:
    """Numeric features; sensor E also relative to the turbine's level so far and to the day before.

    Both windows run over one turbine's days (about thirty rows a month),
    never over its readings.
    """
    by_day = Window.partitionBy("turbine_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (training
            .withColumn("was_faulty", (F.col("status_at_start") == "faulty").cast("double"))
            .withColumn("sensor_e_lift",
                        F.col("sensor_e_avg") - F.avg("sensor_e_avg").over(so_far))
            .withColumn("sensor_e_max_lift",
                        F.col("sensor_e_max") - F.avg("sensor_e_max").over(so_far))
            .withColumn("sensor_e_rise", F.col("sensor_e_avg") - F.lag("sensor_e_avg").over(by_day))
            .withColumn("sensor_e_max_rise",
                        F.col("sensor_e_max") - F.lag("sensor_e_max").over(by_day))
            .fillna(0.0, subset=[c for c in FEATURES if c != "rated_kw"])
            .withColumn("rated_kw", F.coalesce(F.col("rated_kw").cast("double"), F.lit(0.0))))


def train_failure_model(training: DataFrame, seed: int = 7):
    """Fit a random forest on the given rows; returns an MLlib PipelineModel."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="fails_next_day", featuresCol="features",
                                    numTrees=100, maxDepth=5, seed=seed)
    # A copy has no training summary.  That holds the session, which can't be sent to tasks
    # once the session has observed a query.
    return Pipeline(stages=[assembler, forest]).fit(training).copy()


def score_failure_risk(model, rows: DataFrame) -> DataFrame:
    """turbine_id, day and the predicted probability of a fault the next day."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    return scored.select("turbine_id", "day",
                         vector_to_array("probability")[1].alias("risk"))


def failure_risk(training: DataFrame, train_before: str = "2025-03-21",
                 score_from: str = "2025-03-21", score_to: str = "2025-03-29"):
    """Train on days before ``train_before``; score days in [score_from, score_to].

    Returns (model, scored rows).  Labels of scored days are never used.
    """
    features = model_features(training)
    train = features.where(F.col("day") < F.lit(train_before).cast("date"))
    model = train_failure_model(train)
    score = features.where(F.col("day").between(F.lit(score_from).cast("date"),
                                                F.lit(score_to).cast("date")))
    return model, score_failure_risk(model, score)


# Reference SQL (DuckDB dialect) for the training set over the raw tables.

FAILURE_TRAINING_SET_SQL = f"""
WITH clean AS ({_q.CLEAN_READINGS_SQL}), st AS ({_q.CLEAN_STATUS_SQL}),
dim AS ({_q.TURBINE_DIM_SQL}),
daily AS (SELECT turbine_id, CAST(ts AS DATE) AS day, count(*) AS readings,
                 avg(energy) AS energy_avg, avg(sensor_e) AS sensor_e_avg,
                 max(sensor_e) AS sensor_e_max, stddev_samp(sensor_d) AS sensor_d_std
          FROM clean GROUP BY 1, 2),
at_start AS (
  SELECT d.turbine_id, d.day, arg_max(s.status, s.valid_from) AS status_at_start
  FROM daily d JOIN st s ON s.turbine_id = d.turbine_id
   AND s.valid_from <= CAST(d.day AS TIMESTAMP)
   AND (s.valid_to IS NULL OR CAST(d.day AS TIMESTAMP) < s.valid_to)
  GROUP BY 1, 2),
nxt AS (SELECT DISTINCT turbine_id, CAST(valid_from AS DATE) - 1 AS day
        FROM st WHERE status = 'faulty')
SELECT d.turbine_id, d.day, d.readings, d.energy_avg, d.sensor_e_avg, d.sensor_e_max,
       d.sensor_d_std, m.model, m.rated_kw, a.status_at_start,
       CASE WHEN n.turbine_id IS NOT NULL THEN 1 ELSE 0 END AS fails_next_day
FROM daily d LEFT JOIN dim m ON d.turbine_id = m.turbine_id
LEFT JOIN at_start a ON d.turbine_id = a.turbine_id AND d.day = a.day
LEFT JOIN nxt n ON d.turbine_id = n.turbine_id AND d.day = n.day
"""

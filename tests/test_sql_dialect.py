"""The SQL form of each basic query returns the same rows as the DataFrame form."""

from __future__ import annotations

import pytest

from compare import rows_of_spark
from fleetlake.operators import analytics
from fleetlake.operators.analytics_sql import QUERIES, run_sql
from fleetlake.plans import readings

FORMS = {
    "sensor_ab_total": analytics.sensor_ab_total,
    "low_energy_readings": analytics.low_energy_readings,
    "below_mean_for_turbines": analytics.below_mean_for_turbines,
    "sensor_d_vs_turbine_mean": analytics.sensor_d_vs_turbine_mean,
    "turbine_mean_energy": analytics.turbine_mean_energy,
    "energy_delta": analytics.energy_delta,
    "energy_level_bands": analytics.energy_level_bands,
    "energy_level_function": lambda df: analytics.energy_level_by_function(df),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_sql_matches_dataframe(spark, sf001, name):
    raw = readings.raw_readings(spark, sf001)
    raw.createOrReplaceTempView("bronze_readings_sql")
    analytics.define_energy_function(spark)
    got = run_sql(spark, name, "bronze_readings_sql")
    assert got.columns == FORMS[name](raw).columns
    assert rows_of_spark(got) == rows_of_spark(FORMS[name](raw))


def test_sql_keeps_the_order(spark, sf001):
    raw = readings.raw_readings(spark, sf001)
    raw.createOrReplaceTempView("ordered_readings")
    got = [r["avg_energy"] for r in run_sql(spark, "turbine_mean_energy", "ordered_readings").collect()]
    assert got == [r["avg_energy"] for r in analytics.turbine_mean_energy(raw).collect()]

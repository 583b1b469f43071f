"""The basic analytic queries on a handful of hand-made bronze rows, with edge values."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlake.operators import analytics

COLUMNS = ("row INT, turbine_id STRING, timestamp STRING, sensor_A STRING, sensor_B STRING, "
           "sensor_D STRING, energy STRING, msg_seq BIGINT, received_at TIMESTAMP, "
           "source_file STRING")
T0 = dt.datetime(2025, 3, 1)
ROWS = [
    (1, "A", "9", "0.1", "0.2", "9.5", "0.1", 1, T0, "f1"),
    (2, "A", "10", "-1.0", "1", "10.2", "0.001", 2, T0, "f1"),
    (3, "A", "11", "-0.5", None, "-1.0", "0.002", 3, T0, "f1"),
    (4, "B", "1", "0", "0", None, None, 4, T0, "f1"),
    (5, None, "1", "0", "0", "1", "0.5", 5, T0, "f1"),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def by_row(df, col):
    return [r[col] for r in df.orderBy("row").collect()]


def test_sum_in_double_and_float(bronze):
    double = analytics.sensor_ab_total(bronze.select("*")).collect()
    assert double[0]["total_sensor_ab"] == 0.30000000000000004
    assert double[2]["total_sensor_ab"] is None
    single = analytics.sensor_ab_total(bronze, dtype="float").collect()
    assert abs(single[0]["total_sensor_ab"] - 0.30000001192092896) < 1e-12


def test_strict_thresholds(bronze):
    kept = analytics.low_energy_readings(bronze).collect()
    assert [(r["turbine_id"], r["timestamp"]) for r in kept] == [("A", "11")]


def test_join_drops_null_id_and_sorts_numerically(bronze):
    rows = analytics.sensor_d_vs_turbine_mean(bronze).collect()
    assert [(r["turbine_id"], r["sensor_D"]) for r in rows] == [
        ("A", 10.2), ("A", 9.5), ("A", -1.0), ("B", None)]
    assert rows[0]["avg_sensor_D"] == pytest.approx((9.5 + 10.2 - 1.0) / 3)


def test_group_mean_rounding_and_null_group(bronze):
    rows = analytics.turbine_mean_energy(bronze).collect()
    assert [(r["turbine_id"], r["avg_energy"]) for r in rows] == [
        (None, 0.5), ("A", 0.034333), ("B", None)]


def test_lag_orders_text_and_keeps_nulls(bronze):
    out = analytics.energy_delta(bronze).collect()
    prev = {(r["turbine_id"], r["timestamp"]): r["previous_energy"] for r in out}
    assert prev[("A", "9")] == 0.002
    assert prev[("A", "10")] is None
    assert prev[("A", "11")] == 0.001
    assert prev[("B", "1")] is None and prev[(None, "1")] is None


def test_bands_and_stored_function_differ_on_null(spark, bronze):
    bands = [r["energy_level"] for r in analytics.energy_level_bands(bronze).collect()]
    assert bands == ["Normal", "Low", "Low", None, "High"]
    name = analytics.define_energy_function(spark, "categorize_energy_test")
    called = [r["energy_level"] for r in
              analytics.energy_level_by_function(bronze, name).collect()]
    assert called == ["Normal", "Low", "Low", "Normal", "High"]


def test_below_mean_with_explicit_turbines(bronze):
    # mean of 0.1, 0.001, 0.002, 0.5 is 0.15075
    rows = analytics.below_mean_for_turbines(bronze, ["A"]).collect()
    assert sorted(r["energy"] for r in rows) == ["0.001", "0.002", "0.1"]


def test_count_named_table_binds_the_name(spark, bronze):
    bronze.createOrReplaceTempView("edge_readings")
    assert analytics.count_named_table(spark, "edge_readings").collect()[0]["row_count"] == 5
    for bad in ["", None, "no_such_table", "edge_readings; DROP TABLE x", "edge readings"]:
        with pytest.raises(Exception):
            analytics.count_named_table(spark, bad).collect()

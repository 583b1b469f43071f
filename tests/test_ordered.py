"""Bucketed per-key computations agree with plain per-key windows (brute force)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from fleetlake.operators.status import status_at


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", "c", None])
        ts = start + dt.timedelta(seconds=rng.randrange(0, 5 * 86400))
        value = None if rng.random() < 0.1 else round(rng.random(), 3)
        rows.append((key, ts, i, value))
    # repeated instants on the hot key, made up to exercise ties
    rows += [("hot", start + dt.timedelta(hours=5), 10_000 + i, 0.5) for i in range(5)]
    return spark.createDataFrame(rows, "k STRING, ts TIMESTAMP, seq BIGINT, v DOUBLE")


def test_status_at_with_overlapping_labels(spark):
    rng = random.Random(8)
    start = dt.datetime(2025, 3, 1)

    def moment():
        # Some on midnight, some equal.
        return start + dt.timedelta(hours=rng.choice([24 * rng.randrange(12), rng.randrange(300)]))

    labels = {}
    for i in range(60):
        at = moment()
        end = None if i % 15 == 0 else at + dt.timedelta(hours=rng.choice([0, 1, 5, 24, 90]))
        labels[f"t{i % 3}", at] = (f"t{i % 3}", at, end, f"s{i}")
    points = [(f"t{i % 4}", moment(), i) for i in range(400)]
    got = status_at(spark.createDataFrame(points, "turbine_id STRING, ts TIMESTAMP, n INT"),
                    spark.createDataFrame(list(labels.values()), "turbine_id STRING, valid_from TIMESTAMP, "
                                          "valid_to TIMESTAMP, status STRING"))
    want = {n: max(((a, s) for u, a, b, s in labels.values() if u == t and a <= ts and (b is None or ts < b)),
                   default=(None, None))[1] for t, ts, n in points}
    assert {r["n"]: r["status"] for r in got.collect()} == want
    assert got.count() == len(points)

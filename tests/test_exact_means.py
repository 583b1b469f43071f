"""Means of numbers given as text equal those of Python's fractions."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from fleetlake.functions.exact import exact_mean, exact_means, is_below
from fleetlake.operators import analytics

SCHEMA = "turbine_id string, energy string"


def made_up_numbers():
    rng = random.Random(3)

    def number():
        digits = "".join(rng.choices("0123456789", k=rng.choice([1, 3, 7, 20, 60])))
        at = rng.randint(0, len(digits))
        text = digits[:at] + rng.choice(["", "."]) + digits[at:]
        power = rng.choice(["", "", "e5", "E-20", "e+40", "e-330", "e200"])
        return rng.choice(["", "-", "+", "  "]) + text + power + rng.choice(["", " "])

    rows = [(f"t{rng.randint(0, 9)}", number()) for _ in range(600)]
    return rows + [("t1", None), ("t1", ""), ("t1", "ERROR"), ("t2", "NaN"), ("t3", "1e999"), (None, "1e40"),
                   (None, "1e-20"), ("none", "ERROR"), ("zero", "0.000"), ("zero", "-0e7")]


def value(text):
    text = (text or "").strip()
    if not text or text in ("ERROR", "NaN", "1e999"):
        return None
    return Fraction(text) if float(text) else Fraction(0)


def rounded(mean, places=6):
    whole = int(abs(mean) * 10 ** places + Fraction(1, 2))
    return float(Fraction(whole if mean > 0 else -whole, 10 ** places))


def test_group_means_are_exact(spark):
    rows = made_up_numbers()
    groups = defaultdict(list)
    for t, text in rows:
        groups[t] += [] if value(text) is None else [value(text)]
    want = {t: rounded(sum(v) / len(v)) if v else None for t, v in groups.items()}
    table = spark.createDataFrame(rows, SCHEMA)
    assert {r.turbine_id: r.avg_energy for r in analytics.turbine_mean_energy(table).collect()} == want
    assert want[None] == 5e39
    assert exact_means(table.limit(0), ["turbine_id"], "energy", 6, "mean").count() == 0


@pytest.mark.parametrize("texts", [
    ["1e40", "1e-20", "5e39", "5000000000000000000000000000000000000000", "4.9999999999999999999999999999e39"],
    ["0.1", "0.1", "0.10000000000000000000001", "0.1000000000000000000000033333", "0.2", "-0.1"],
    ["1e-30", "3e-30", "2e-30", "2.00000000000000000001e-30", "1.99999999999999999999e-30"],
    ["0", "-0", "1", "-1", "1e-400"], ["-7", "-7.000000000000000000001", "-6.999999999999999999999"], ["x", None]])
def test_below_the_mean_is_exact(spark, texts):
    rows = spark.createDataFrame([("t", x) for x in texts], SCHEMA)
    numbers = [v for v in map(value, (t if t != "x" else None for t in texts)) if v is not None]
    mean = exact_mean(rows, "energy")
    assert mean == (sum(numbers) / len(numbers) if numbers else None)
    want = [t for t in texts if t not in ("x", None) and value(t) < mean]
    assert sorted(r.energy for r in analytics.below_mean_for_turbines(rows, ["t"]).collect()) == sorted(want)
    if mean is not None:
        assert rows.where(is_below("energy", mean)).count() == len(want)

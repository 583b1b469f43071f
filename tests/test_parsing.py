"""Text parsing: numbers, event times and ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlake.functions.parse import normalize_id, parse_decimal, parse_double, parse_event_time


def test_numbers(spark):
    cases = [(" 1.5 ", 1.5), ("NaN", None), ("1.2e-3", 0.0012), ("ERROR", None), ("", None),
             (None, None), ("1.5d", None), ("-3", -3.0), (".5", 0.5), ("3.", 3.0),
             ("1e400", None), ("Infinity", None), ("0x1p3", None), ("1 2", None), ("+2", 2.0)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(parse_double("v")).collect()]
    assert got == [want for _, want in cases]


def test_exact_decimal_keeps_digits(spark):
    df = spark.createDataFrame([("0.1",), ("1.2e-3",), ("x",)], "v string")
    got = [r[0] for r in df.select(parse_decimal("v").cast("string")).collect()]
    assert got == ["0.100000000000", "0.001200000000", None]


def test_event_time_is_utc_whatever_the_session_zone(spark):
    texts = ["2025-03-01 00:00:20.542", "0000-00-00 00:00:00.000", "N/A",
             " 2025-03-01 00:00:20.542", "2025-02-30 00:00:00.000", None, "2025-03-01 00:00:20"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(F.unix_micros(parse_event_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1740787220542000, None, None, None, None, None, None]


def test_event_times_must_exist_in_the_calendar(spark):
    texts = ["2025-03-01 24:00:00.000", "2025-03-01 23:59:60.000", "0000-01-01 00:00:00.000", "2025-13-01 00:00:00.000",
             "2025-03-01 00:00:00.000\n", "0001-01-01 00:00:00.000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_event_time("t"))).collect()]
    assert got == [None] * 5 + [-62135596800]


def test_a_number_is_cast_once(spark, capsys):
    df = spark.range(3).select(F.col("id").cast("string").alias("v"))
    df.select(parse_double("v")).explain("codegen")
    assert capsys.readouterr().out.count("processFloatingPointSpecialLiterals") == 1


def test_ids(spark):
    df = spark.createDataFrame([(" AbC ",), ("",), ("  ",), (None,)], "v string")
    assert [r[0] for r in df.select(normalize_id("v")).collect()] == ["abc", None, None, None]


def test_cast_then_verify_equals_the_decimal_pattern(spark):
    import math
    import random
    import re

    from fleetlake.functions.parse import DECIMAL_TEXT

    rng = random.Random(11)
    alphabet = "0123456789+-.eE xXdDfFnNaIy\t"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(4000)]
    texts += ["1e5", "-.5e-3", "0x1p3", "1.5d", "Infinity", "-NaN", "\t1", "1\t", " 2 ", "9e999"]

    def expected(t):
        s = t.strip(" ")
        if re.fullmatch(DECIMAL_TEXT, s):
            v = float(s)
            return v if math.isfinite(v) else None
        return None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_double("t")).collect()]
    assert got == [expected(t) for t in texts]

"""Exact means of numbers given as text, whatever their size and number of digits.

A number is cut into pieces of at most twelve digits, each with a power of ten.
Spark adds up the pieces of each power as decimals, which cannot round or
overflow, and only the few sums of a group meet at the end, as whole numbers of
any length.  Nearly all numbers are short and are one piece.

Text that is no number, or too large for a DOUBLE, is skipped; a number too small
for one counts as zero.
"""

from __future__ import annotations

import math
import sys
from fractions import Fraction

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.parse import parse_decimal, parse_double

# The workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE = 12
# Sums of 10^14 pieces still fit.
_AMOUNT = "DECIMAL(28,12)"


def _written(text: Column) -> tuple[Column, Column, Column]:
    """Sign, digits and power of ten of decimal text."""
    mantissa = F.substring_index(text, "e", 1)
    power = F.when(F.instr(text, "e") > 0, F.substring_index(text, "e", -1).try_cast("int")).otherwise(0)
    point = F.instr(mantissa, ".")
    places = F.when(point > 0, F.length(mantissa) - point).otherwise(0)
    digits = F.ltrim(F.translate(mantissa, "+-.", ""), F.lit("0"))
    return F.when(mantissa.startswith("-"), "-").otherwise(""), digits, power - places


def _is_short(text: Column) -> Column:
    return (F.length(text) <= PIECE + 1) & (F.instr(text, "e") == 0)


def pieces(c: str) -> Column:
    """Structs of ``power``, ``amount`` and ``n``, which is 1 in one piece of each number."""
    sign, digits, power = _written(F.lower(F.trim(F.col(c))))

    def piece(i):
        end = F.length(digits) - PIECE * i
        start = F.greatest(end - PIECE + 1, F.lit(1))
        amount = F.concat(sign, F.substring(digits, start, end - start + 1)).cast(_AMOUNT)
        return F.struct((power + PIECE * i).alias("power"), amount.alias("amount"), (i == 0).cast("long").alias("n"))

    zero = F.struct(F.lit(0).alias("power"), F.lit(0).cast(_AMOUNT).alias("amount"), F.lit(1).cast("long").alias("n"))
    value = parse_double(c)
    return F.when(value == 0, F.array(zero)).when(value.isNotNull(), F.transform(
        F.sequence(F.lit(0), F.ceil(F.length(digits) / PIECE).cast("int") - 1), piece))


def _sums(df: DataFrame, keys: list[str], c: str) -> DataFrame:
    """``power``, ``amount`` and ``n`` for each group; a group without numbers has one row."""
    text = F.lower(F.trim(F.col(c)))
    short = F.when(_is_short(text), parse_decimal(c, _AMOUNT))
    # Most numbers need no cutting, so they are added up as they are.
    few = df.groupBy(*keys).agg(F.lit(0).alias("power"), F.sum(short).alias("amount"), F.count(short).alias("n"))
    rest = df.where(~_is_short(text)).select(*keys, F.explode(pieces(c)).alias("piece"))
    return few.unionByName(rest.groupBy(*keys, F.col("piece.power").alias("power")).agg(
        F.sum("piece.amount").alias("amount"), F.sum("piece.n").alias("n")))


def _mean(sums) -> Fraction | None:
    """The mean from (power, amount, n) of each power."""
    n = sum(s["n"] for s in sums)
    return sum(Fraction(s["amount"] or 0) * Fraction(10) ** s["power"] for s in sums) / n if n else None


def _rounded(value: Fraction, places: int) -> float:
    """Rounded half away from zero."""
    whole = math.floor(abs(value) * 10 ** places + Fraction(1, 2))
    return float(Fraction(whole if value > 0 else -whole, 10 ** places))


def exact_means(df: DataFrame, keys: list[str], c: str, places: int, name: str) -> DataFrame:
    """The mean of the numbers in ``c`` for each group, rounded half away from zero; NULL without numbers."""
    @F.arrow_udf("double")
    def mean(sums: pa.Array) -> pa.Array:
        means = (_mean(s) for s in sums.to_pylist())
        return pa.array([None if m is None else _rounded(m, places) for m in means], pa.float64())

    # A group has at most a sum for each power of ten.
    return _sums(df, keys, c).groupBy(*keys).agg(
        F.collect_list(F.struct("power", "amount", "n")).alias("sums")).select(*keys, mean("sums").alias(name))


def exact_mean(df: DataFrame, c: str) -> Fraction | None:
    """The mean of all numbers in ``c``; the few sums are combined here."""
    return _mean([r.asDict() for r in _sums(df, [], c).collect()])


def is_below(c: str, bound: Fraction) -> Column:
    """True when the number in ``c`` is less than ``bound``, to 35 digits; NULL for other text.

    Rounding to DOUBLE keeps the order, so only numbers that round to the same
    DOUBLE as the bound are compared digit by digit.
    """
    near = float(bound)
    shift = -int(f"{near:e}".split("e")[1])
    sign, digits, power = _written(F.lower(F.trim(F.col(c))))
    scaled = F.concat(sign, F.lit("0"), digits, F.lit("e"), power + shift).try_cast("DECIMAL(38,35)")
    edge = F.lit(f"{math.ceil(bound * Fraction(10) ** (shift + 35))}e-35").cast("DECIMAL(38,35)")
    value = parse_double(c)
    return F.when(value != near, value < near).when(value.isNotNull(), scaled < edge)

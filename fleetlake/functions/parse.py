"""Column expressions that turn landed text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.  None of them raises on bad
input: text that does not parse becomes NULL, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# A plain decimal number, optionally signed, optionally in scientific
# notation: 12, -0.5, .5, 3., 1.2e-3.  NaN, Infinity, hex floats and Java
# suffixes such as 1.5d are not numbers here.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Spark casts text to DOUBLE the way Java reads a number, which also takes
# NaN, Infinity, hex floats (0x1p3), a type suffix (1.5d, 2f) and control
# characters around the digits.  After a successful cast these are the only
# forms left to refuse, and a few byte checks find them far more cheaply
# than matching DECIMAL_TEXT on every cell.
_SUFFIXES = ("d", "D", "f", "F")


# The only accepted event-time layout: yyyy-MM-dd HH:mm:ss.SSS.
EVENT_TIME_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"

# Exact type used when a mean must be computed without binary rounding.
EXACT_DECIMAL = "DECIMAL(38,12)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _plain_number(text: Column, value: Column) -> Column:
    """True when ``value`` (the cast of ``text``) came from plain decimal text.

    It names ``value`` twice, so that Spark casts once and keeps the result for the caller too.
    """
    last = F.substring(text, -1, 1)
    return ((value < F.lit(float("inf"))) & (value > F.lit(float("-inf")))
            & (F.instr(text, "x") == 0) & (F.instr(text, "X") == 0)
            & ~last.isin(*_SUFFIXES) & (F.substring(text, 1, 1) > " ") & (last > " "))


def is_decimal_text(c) -> Column:
    """True when the trimmed text is a decimal number; NULL for NULL input."""
    return F.trim(_col(c)).rlike(DECIMAL_TEXT)


def parse_double(c) -> Column:
    """Trimmed decimal text as DOUBLE; anything else, and overflow, is NULL."""
    text = F.trim(_col(c))
    value = text.try_cast("double")
    return F.when(_plain_number(text, value), value)


def parse_float(c) -> Column:
    """Trimmed decimal text as 32-bit FLOAT, for callers that want it."""
    return parse_double(c).cast("float")


def parse_decimal(c, dtype: str = EXACT_DECIMAL) -> Column:
    """Trimmed decimal text as an exact DECIMAL; NULL when it does not fit."""
    text = F.trim(_col(c))
    return F.when(_plain_number(text, text.try_cast("double")), text.try_cast(dtype))


def parse_json_object(c, schema: StructType) -> Column:
    """Text that is exactly one JSON object, as a struct; anything else is NULL.

    Parsed as a list of one, text with a second object or anything else after
    the first stands out; Spark alone would take the first and forget the rest.
    """
    text = _col(c)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema))
    return F.when((F.size(listed) == 1) & F.ltrim(text).startswith("{"), F.get(listed, F.lit(0)))


def parse_event_time(c) -> Column:
    """Event-time text ``yyyy-MM-dd HH:mm:ss.SSS`` read as a UTC instant.

    The text must match the layout exactly (no trimming) and be a real
    calendar time.  The zone is appended to the text, so the result does not
    depend on the session time zone.  With the layout known, a cast reads the
    same times as a format would, in less time.
    """
    text = _col(c)
    return F.when(text.rlike(EVENT_TIME_TEXT), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def normalize_id(c) -> Column:
    """Ids compare trimmed and lower-cased; blank ids become NULL."""
    text = F.lower(F.trim(_col(c)))
    return F.when(text != "", text)


def normalize_upper(c) -> Column:
    """Codes such as privileges and countries compare trimmed, upper-case."""
    return F.upper(F.trim(_col(c)))


def seconds_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later`` with fractions, as DOUBLE."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)

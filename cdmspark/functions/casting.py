"""Lenient text-to-type conversion for EAV values.

Every function takes a string Column and returns a typed Column that is null whenever the text
does not convert, so the same plan runs identically with ANSI mode on or off.  All of them are
built from JVM-side regular expressions and ``try_cast``; nothing runs in Python.

Rules:

* integers: optional sign, digits and an optional decimal fraction, which is truncated toward
  zero (``2.7`` gives 2, ``-2.7`` gives -2).  Out of range gives null.  Exponents are not integers.
* bigint: the same rule, parsed exactly (never by way of a double).
* float, double: a decimal number with an optional exponent.  ``NaN`` and ``Infinity`` are not.
* date: ISO ``yyyy-mm-dd``; a time and offset after it are ignored, other text gives null.  A compact
  ``yyyymmdd`` value is null, as is an impossible date.
* wall-clock timestamp: the date and ``hh:mm[:ss[.fff]]`` clock reading, with any UTC offset
  dropped.  A date alone gives midnight.
* instant timestamp: like the wall clock, then shifted by the UTC offset so the result is UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NONE_TOKEN = "None"

INT_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
INT_PART = r"^\s*([+-]?\d*)"
STRICT_INT_TEXT = r"^\s*([+-]?\d+)\s*$"
DECIMAL_TEXT = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"
DATE_PREFIX = r"^\s*(\d{4}-\d{2}-\d{2})"
CLOCK_PREFIX = r"^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?"
CLOCK_TAIL = r"\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\s*$"
CLOCK_TEXT = CLOCK_PREFIX.removesuffix(")?") + CLOCK_TAIL
DATETIME_PREFIX = r"^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)"
OFFSET_SUFFIX = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*([+-])(\d{2})(?::?(\d{2}))?\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_token(col: Column | str, token: str = NONE_TOKEN) -> Column:
    """The value, or null when it is the text written for a missing value."""
    c = _c(col)
    return F.when(c != F.lit(token), c)


def to_integral(col: Column | str, type_name: str = "int") -> Column:
    """Integer or bigint from text, truncating a decimal fraction; null on any failure."""
    c = _c(col)
    whole = F.regexp_extract(c, INT_PART, 1)
    digits = F.when(whole.rlike(r"\d"), whole).otherwise(F.lit("0"))
    return F.when(c.rlike(INT_TEXT), digits.try_cast(type_name))


def to_strict_integral(col: Column | str, type_name: str = "int") -> Column:
    """Integer from text that is only an optional sign and digits (white space ignored)."""
    c = _c(col)
    return F.when(c.rlike(STRICT_INT_TEXT), F.regexp_extract(c, STRICT_INT_TEXT, 1).try_cast(type_name))


def to_fractional(col: Column | str, type_name: str = "double") -> Column:
    """Float or double from decimal text with an optional exponent."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_TEXT), F.regexp_extract(c, DECIMAL_TEXT, 1).try_cast(type_name))


def to_date(col: Column | str) -> Column:
    """Date from ISO text; a clock time and offset after it are ignored, other text is a failure."""
    c = _c(col)
    return F.when(c.rlike(CLOCK_TEXT), F.regexp_extract(c, DATE_PREFIX, 1).try_cast("date"))


def _clock_text(c: Column) -> Column:
    day = F.regexp_extract(c, CLOCK_PREFIX, 1)
    clock = F.regexp_extract(c, CLOCK_PREFIX, 2)
    return F.when(clock == "", day).otherwise(F.concat(day, F.lit(" "), clock))


def to_wall_clock(col: Column | str) -> Column:
    """Timestamp without time zone: the clock reading as written, any UTC offset dropped."""
    c = _c(col)
    return F.when(c.rlike(CLOCK_TEXT), _clock_text(c).try_cast("timestamp_ntz"))


def utc_offset_minutes(col: Column | str) -> Column:
    """Minutes east of UTC written after a clock reading, 0 when there is none."""
    c = _c(col)
    sign = F.when(F.regexp_extract(c, OFFSET_SUFFIX, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(c, OFFSET_SUFFIX, 2).try_cast("int")
    minutes = F.coalesce(F.regexp_extract(c, OFFSET_SUFFIX, 3).try_cast("int"), F.lit(0))
    return F.when(c.rlike(OFFSET_SUFFIX), sign * (hours * 60 + minutes)).otherwise(F.lit(0))


def to_utc_instant(col: Column | str) -> Column:
    """Timestamp in UTC: the clock reading shifted by its UTC offset (none means UTC)."""
    c = _c(col)
    wall = to_wall_clock(c)
    return F.timestamp_add("MINUTE", -utc_offset_minutes(c), wall)


def is_valid_datetime(col: Column | str) -> Column:
    """True when the text starts with a valid date and clock time."""
    c = _c(col)
    text = F.concat(F.regexp_extract(c, DATETIME_PREFIX, 1), F.lit(" "),
                    F.regexp_extract(c, DATETIME_PREFIX, 2))
    return c.rlike(DATETIME_PREFIX) & text.try_cast("timestamp_ntz").isNotNull()


def convert(col: Column | str, type_name: str, *, offset_timestamps: bool = False) -> Column:
    """Convert text to a declared column type with the lenient rules above."""
    if type_name == "string":
        return _c(col)
    if type_name in ("int", "bigint"):
        return to_integral(col, type_name)
    if type_name in ("float", "double"):
        return to_fractional(col, type_name)
    if type_name == "date":
        return to_date(col)
    if type_name == "timestamp_ntz":
        return to_utc_instant(col) if offset_timestamps else to_wall_clock(col)
    raise ValueError(f"no lenient conversion for type {type_name!r}")


def fits_type(col: Column | str, type_name: str) -> Column:
    """True when the text is a well-formed value of the declared type (used by type checks).

    Stricter than :func:`convert` for integers: a fraction such as ``2.7`` does not fit.
    Timestamps need a clock time after the date.
    """
    c = _c(col)
    if type_name in ("int", "bigint"):
        return to_strict_integral(c, type_name).isNotNull()
    if type_name in ("float", "double"):
        return c.rlike(DECIMAL_TEXT)
    if type_name == "date":
        return F.regexp_extract(c, DATE_PREFIX, 1).try_cast("date").isNotNull()
    if type_name == "timestamp_ntz":
        return is_valid_datetime(c)
    return F.lit(True)

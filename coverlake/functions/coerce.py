"""Column coercions for drifting document values.

Landed documents carry numbers as text ("3.0"), booleans as "True" or "0",
NaN markers and ISO timestamps with or without a zone.  These expressions
turn such text into typed values on the JVM, with null for anything that
does not fit, so one bad cell never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings read as booleans.
TRUE_TEXTS = ["true", "True", "1"]
FALSE_TEXTS = ["false", "False", "0"]
# Spellings read as a missing number.
NAN_TEXTS = ["NaN", "nan", '"NaN"', '"nan"', "Infinity", "-Infinity", '"Infinity"', '"-Infinity"', "inf", "-inf"]

# Text that is a number as a whole, so that a suffix such as in ``5D`` isn't read as a type.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Text that begins with a full date; a bare year or time of day is neither a date nor an instant.
FULL_DATE = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])"

BOM = "﻿"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c: Column | str) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(col_(c), f"^{BOM}", "")


def whole_number(c: Column | str) -> Column:
    """Integer text, optionally with a trailing '.0', as bigint; anything else null."""
    c = F.trim(col_(c).cast("string"))
    return F.when(c.rlike(r"^-?[0-9]+(\.0)?$"),
                  F.regexp_replace(c, r"\.0$", "").try_cast("bigint"))


def to_boolean(c: Column | str) -> Column:
    """'true'/'True'/'1' are true, 'false'/'False'/'0' false, anything else null."""
    c = col_(c).cast("string")
    return F.when(c.isin(TRUE_TEXTS), F.lit(True)).when(c.isin(FALSE_TEXTS), F.lit(False))


def clean_double(c: Column | str) -> Column:
    """Numeric text as double; NaN, infinities and non-numeric text become null."""
    c = F.trim(col_(c).cast("string"))
    d = c.try_cast("double")
    return F.when(~c.isin(NAN_TEXTS) & c.rlike(NUMBER) & d.isNotNull() & ~F.isnan(d)
                  & (F.abs(d) != F.lit(float("inf"))), d)


def iso_date(c: Column | str) -> Column:
    """The calendar date written before any 'T' of an ISO text; null if unparseable."""
    day = F.substring_index(col_(c).cast("string"), "T", 1)
    return F.when(day.rlike(FULL_DATE), day.try_cast("date"))


def utc_instant(c: Column | str) -> Column:
    """An ISO instant; text without a zone is read as UTC (jobs run with a UTC session)."""
    text = col_(c).cast("string")
    return F.when(text.rlike(FULL_DATE), text.try_cast("timestamp"))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of an instant (jobs run with a UTC session)."""
    return F.to_date(col_(c))


def is_nan_marker(c: Column | str) -> Column:
    """True for the NaN spellings used as missing values."""
    return col_(c).isin(NAN_TEXTS)


def present_text(c: Column | str) -> Column:
    """Text with NaN markers turned to null."""
    c = col_(c)
    return F.when(~c.isin(NAN_TEXTS), c)


def is_numeric(c: Column | str) -> Column:
    """True when the text reads as a number; currency signs and thousands commas are allowed."""
    t = F.regexp_replace(F.trim(col_(c).cast("string")), r"[$,]", "")
    return F.coalesce(t.rlike(NUMBER), F.lit(False))

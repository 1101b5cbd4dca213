"""Parsers from raw strings to typed values.

Spark runs in ANSI mode, where a bad cast raises; every parser here validates
the text first or uses ``try_cast``, so bad input becomes NULL instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

# Wall-clock times: ISO date and time with an optional fraction of a second,
# or US month/day/year with one- or two-digit month and day.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z"
US_DATETIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})\z"

# Dates: ISO 'YYYY-MM-DD' and review style 'MM D, YYYY'.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_DAY_YEAR = r"^([0-9]{1,2}) ([0-9]{1,2}), ([0-9]{4})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def decimal_number(c: Column | str) -> Column:
    """Trimmed text read as a decimal number ('4', '4.0', ' 5.00 '); NULL otherwise."""
    t = strip_outer_space(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def whole_number_in(c: Column | str, lo: int, hi: int) -> Column:
    """A decimal number that equals a whole number in [lo, hi], as int; NULL otherwise."""
    v = decimal_number(c)
    return F.when((v >= lo) & (v <= hi) & (v == F.floor(v)), v.cast("int"))


def field(c: Column | str, sep: str, i: int) -> Column:
    """Item ``i`` of the text split at a literal separator; NULL when it is missing."""
    return F.get(F.split(_col(c), re.escape(sep), -1), i)


def digits_year(c: Column | str, type_: str = "int") -> Column:
    """A year written as ASCII digits only, as a whole number; '1980.0', '' and NULL give NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast(type_))


def wallclock_time(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS[.f]' or 'M/D/YYYY HH:MM:SS' as a zone-free timestamp.

    The written hour is kept exactly: nothing passes through a session time
    zone. US dates are rewritten to 'YYYY-M-D ...', which the cast accepts.
    """
    c = _col(c)
    us = F.regexp_replace(c, US_DATETIME, "$3-$1-$2 $4")
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz")).when(
        c.rlike(US_DATETIME), us.try_cast("timestamp_ntz")
    )


def iso_date(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD'; anything else (or an impossible date) gives NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def month_day_year(c: Column | str) -> Column:
    """Parse 'MM D, YYYY' (month may have a leading zero, day one or two digits)."""
    c = _col(c)
    iso = F.concat_ws(
        "-",
        F.regexp_extract(c, MONTH_DAY_YEAR, 3),
        F.lpad(F.regexp_extract(c, MONTH_DAY_YEAR, 1), 2, "0"),
        F.lpad(F.regexp_extract(c, MONTH_DAY_YEAR, 2), 2, "0"),
    )
    return F.when(c.rlike(MONTH_DAY_YEAR), iso.try_cast("date"))


def yes_no(c: Column | str) -> Column:
    """'Y' is true, 'N' false, anything else NULL."""
    c = _col(c)
    return F.when(c == "Y", F.lit(True)).when(c == "N", F.lit(False))


def age(birth_year: Column | str, as_of: int) -> Column:
    """Age in a reference year: the year minus the birth year."""
    return (F.lit(as_of) - _col(birth_year)).cast("bigint")

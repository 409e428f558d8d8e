"""Lenient and strict readings of raw text, as JVM-side column expressions.

All readings give NULL rather than failing, under either ANSI setting:

* ``lenient_int`` - trim spaces; an optional sign, one or more digits and an
  optional ``.`` followed by digits give the integer part (truncated toward
  zero); anything else, or a value outside 32 bits, gives NULL.
* ``strict_date`` - exactly ``dd-MM-yyyy`` naming a real calendar date.
* ``month_label_date`` - characters 1-3 an English month abbreviation in any
  case and characters 5-6 two digits ``yy``: the first of that month in
  2000+yy. Character 4 may be anything.
* ``decimal_reading`` - a plain decimal number as a double, else NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text accepted by the lenient integer reading; group 1 is the integer part.
LENIENT_INT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"
# Exact day-first date text: two-digit day, two-digit month, four-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
# Plain decimal number text (sign, digits, optional fraction).
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str, source_type: T.DataType | None = None, kind: str = "int") -> Column:
    """Integer reading of a text column (see module doc), as ``kind``: ``int`` or ``bigint``.

    A column that is already numeric is narrowed with ``try_cast``, so an
    out-of-range value becomes NULL instead of failing.
    """
    col = _as_column(c)
    if source_type is not None and not isinstance(source_type, T.StringType):
        if isinstance(source_type, (T.FloatType, T.DoubleType, T.DecimalType)):
            return col.try_cast("decimal(38,0)").try_cast(kind)
        return col.try_cast(kind)
    # Most values are digits alone and need no pattern; text that does not match it gives '' and so NULL.
    plain = F.when(F.translate(col, "0123456789", "") == "", col.try_cast(kind))
    return F.coalesce(plain, F.regexp_extract(F.trim(col), LENIENT_INT_PATTERN, 1).try_cast(kind))


def strict_date(c: Column | str) -> Column:
    """Date reading of exact ``dd-MM-yyyy`` text naming a real day, else NULL."""
    col = _as_column(c)
    # The cast reads year-first text several times faster than a date format reads its own.
    year_first = F.concat_ws("-", F.substring(col, 7, 4), F.substring(col, 4, 2), F.substring(col, 1, 2))
    return F.when(col.rlike(DAY_FIRST_PATTERN), year_first.try_cast("date"))


def month_label_date(c: Column | str) -> Column:
    """First day of the month named by a label such as ``Apr-21`` (see module doc)."""
    col = _as_column(c)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                                F.lower(F.substring(col, 1, 3)))
    yy = F.substring(col, 5, 2)
    ok = (F.length(col) >= 6) & (month_no > 0) & yy.rlike(r"^[0-9]{2}\z")
    return F.when(ok, F.make_date(F.lit(2000) + yy.cast("int"), month_no.cast("int"), F.lit(1)))


def decimal_reading(c: Column | str) -> Column:
    """Double reading of plain decimal text; empty or other text gives NULL."""
    col = _as_column(c)
    text = F.trim(col)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    col = _as_column(c)
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_as_column(c), "month")

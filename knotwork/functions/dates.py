"""Registry dates as Column expressions.

The registry writes dates as day, month abbreviation and two-digit year joined by ``-``
(``5-JUN-99``, ``05-jun-99``). Two-digit years pivot at 20: ``yy > 20`` is ``19yy`` and
anything else ``20yy``, so the readable range is 1921 to 2020. Spark's own ``yy`` pattern
reads ``99`` as 2099, so the century is resolved here before the date is built.

Everything else (null, empty, ``unknown``, one- or four-digit years, ``31-FEB-06``) is null;
:func:`is_malformed_date` tells a malformed value apart from a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order; position + 1 is the month number.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

DATE_PATTERN = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})\z"
CENTURY_PIVOT = 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_registry_date(c: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse a raw ``d-MMM-yy`` string to a DateType value, or null when it is not a real day."""
    raw = _col(c)
    # One regular expression checks the shape; the pieces then come from a plain split, which
    # keeps the expression small enough for whole-stage code generation.
    shaped = raw.rlike(DATE_PATTERN)
    parts = F.split(raw, "-")
    day = F.get(parts, 0).try_cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.upper(F.get(parts, 1))).cast("int")
    yy = F.get(parts, 2).try_cast("int")
    year = F.when(yy > pivot, yy + 1900).otherwise(yy + 2000)
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(shaped & (month > 0), F.try_to_date(iso, "yyyy-MM-dd"))


def is_malformed_date(c: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """True when a raw date is present (not null) but does not parse; empty strings are malformed."""
    raw = _col(c)
    return raw.isNotNull() & parse_registry_date(raw, pivot).isNull()


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end``; negative when the end comes first, null if either is."""
    return F.datediff(_col(end), _col(start)).cast("int")

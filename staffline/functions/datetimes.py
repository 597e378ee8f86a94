"""Hire date-times are stored as text and parsed only when a query needs them.

A value is a time only if it reads ``YYYY-MM-DD``, then ``T`` or one space,
``hh:mm:ss``, an optional fraction, and an optional ``Z`` or ``±hh:mm`` offset,
and names a real calendar date and clock time. The offset is dropped: year,
month and quarter are the ones written. Anything else has no time, so it loads
but reaches no report. Parsing to ``TIMESTAMP_NTZ`` keeps results independent
of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape; group 1 is the local wall-clock part without the offset.
DATETIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?\z"


def hire_time(text: Column | str) -> Column:
    """Local date-time written in ``text`` as ``TIMESTAMP_NTZ``; NULL when it is not a real time.

    The cast rejects impossible dates and clock times (2021-02-29, hour 25,
    second 60) and keeps a fraction to microseconds.
    """
    c = F.col(text) if isinstance(text, str) else text
    # A text that does not match extracts as "", which try_cast turns into NULL.
    return F.regexp_extract(c, DATETIME_PATTERN, 1).try_cast("timestamp_ntz")


def in_year_prefix(text: Column | str, year: int) -> Column:
    """Cheap necessary condition for a valid time in ``year``: the text starts with ``YYYY-``.

    Parquet can use it to skip row groups, and it spares the regular
    expression on rows of other years.
    """
    c = F.col(text) if isinstance(text, str) else text
    return c.startswith(f"{year:04d}-")


# Other year-first forms: the date with dashes, slashes, points or nothing between its
# parts, then perhaps a time to the minute or second, with a fraction and a zone.
_YEAR_FIRST = r"^(\d{4})([-/.]?)(\d{2})\2(\d{2})(?:(?:T| +)(\d{2}):(\d{2})(:\d{2}(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?\z"


def repaired_time(text: Column | str) -> Column:
    """A time in another year-first form, rewritten to the standard one; NULL for any other text.

    Outer spaces are dropped and absent parts are 00; a fraction and a zone stay as written.
    """
    c = F.trim(F.col(text) if isinstance(text, str) else text)
    part = lambda group, absent: F.coalesce(F.nullif(F.regexp_extract(c, _YEAR_FIRST, group), F.lit("")), F.lit(absent))
    date = F.concat_ws("-", part(1, ""), part(3, ""), part(4, ""))
    standard = F.concat(date, F.lit("T"), part(5, "00"), F.lit(":"), part(6, "00"), part(7, ":00"), part(8, ""))
    return F.when(hire_time(standard).isNotNull(), standard)

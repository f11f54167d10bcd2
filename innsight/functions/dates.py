"""Date parsing for booking search fields.

Check-in and check-out arrive as free text.  Only a real calendar date written
``yyyy-MM-dd``, alone or followed by a space and a ``HH:mm:ss`` time, counts;
everything else (empty, ``n/a``, ``31/12/2021``, ``2021-02-30``) is NULL rather
than an error, so dirty rows never fail a job under ANSI mode.

The layout is checked with a regular expression and the date part is then
cast with ``try_cast``, which rejects impossible dates; this is about twice as
fast as formatter-based parsing and stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: yyyy-MM-dd (years 0001-9999), optionally followed by a space and HH:mm:ss.
BOOKING_DATE_PATTERN = (
    r"\A([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}"
    r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def booking_date(text: Column | str) -> Column:
    """Parse a booking date; NULL when the text is not a real date."""
    t = _col(text)
    return F.when(t.rlike(BOOKING_DATE_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def booking_time(text: Column | str) -> Column:
    """Parse a booking time ``yyyy-MM-dd HH:mm:ss`` as written, whatever the session's time zone; else NULL."""
    t = _col(text)
    clock = F.substring(t, 12, 2).try_cast("int") * 3600 + F.substring(t, 15, 2).try_cast("int") * 60
    seconds = F.unix_date(booking_date(t)).cast("bigint") * 86400 + clock + F.substring(t, 18, 2).try_cast("int")
    return F.when(F.length(t) == 19, F.timestamp_seconds(seconds))


def utc_date(time: Column | str) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(time)) / 86400).cast("int"))


def nights(check_in: Column | str = "srch_ci", check_out: Column | str = "srch_co") -> Column:
    """Nights from check-in to check-out; zero and negative stays are kept, unreadable dates give NULL."""
    return F.datediff(booking_date(check_out), booking_date(check_in))

"""Date and time expressions.

All ends of comparison spans are exclusive.  "A year earlier" for a to-date span uses ``add_months``,
which clamps to the month's last day (Feb 29 maps to Feb 28); matching a single day
with the prior year uses month and day of month instead, so Feb 29 has no counterpart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_of_month(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def prior_year_same_day(day: Column) -> Column:
    """The same month and day of month one year earlier; NULL for February 29."""
    return F.when(~((F.month(day) == 2) & (F.dayofmonth(day) == 29)),
                  F.make_date(F.year(day) - 1, F.month(day), F.dayofmonth(day)))


def day_after_year_earlier(as_of: Column) -> Column:
    """Exclusive end of last year's to-date span: the day after as_of a year back."""
    return F.date_add(F.add_months(as_of, -12), 1)


def since_midnight(time: Column) -> Column:
    """Microseconds on the wall clock since midnight."""
    return ((F.hour(time) * 3600 + F.minute(time) * 60).cast("long") * 1_000_000
            + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long"))


def wall_clock_micros(time: Column) -> Column:
    """A wall-clock time as microseconds since 1970, whatever the session's time zone."""
    return F.unix_date(F.to_date(time)).cast("long") * 86_400_000_000 + since_midnight(time)

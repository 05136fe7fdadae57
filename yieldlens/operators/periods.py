"""Report periods: request validation and comparison spans.

A month period compares the 1st of the month through ``as_of`` (the current month) or
the whole month (any other month, future ones included) with the same span a year
earlier.  A year period does the same at year scale.  All span ends are exclusive.

Valid periods are bounded (years 2000..2100, months 1..12: at most 1,212 month periods
and 101 year periods), so span tables are always safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.functions.dates import day_after_year_earlier, first_of_month
from yieldlens.operators.readings import with_day

MIN_YEAR, MAX_YEAR = 2000, 2100


def validate_report_requests(requests: DataFrame) -> DataFrame:
    """Check each queued request; resolve a year request's missing year.

    kind must be exactly ``month`` or ``year``.  Month requests need a month in 1..12,
    then a year in 2000..2100; year requests ignore the month, take the year of their
    own ``as_of`` when the year is NULL, then need 2000..2100.  The first failing check
    is the ``reject_reason``.  Checks run before any date is built, so no invalid value
    ever reaches ``make_date``.
    """
    kind = F.col("kind")
    year = (F.when(kind == "year", F.coalesce(F.col("year"), F.year("as_of")))
            .otherwise(F.col("year")))
    month = F.col("month")
    year_bad = year.isNull() | ~year.between(MIN_YEAR, MAX_YEAR)
    reason = (F.when(kind.isNull() | ~kind.isin("month", "year"), F.lit("bad_kind"))
              .when((kind == "month") & (month.isNull() | ~month.between(1, 12)), F.lit("bad_month"))
              .when(year_bad, F.lit("bad_year")))
    return requests.select(
        "request_id", "kind", year.cast("int").alias("year"), month.cast("int").alias("month"),
        reason.isNull().alias("valid"), reason.alias("reject_reason"))


def month_periods(requests: DataFrame) -> DataFrame:
    """Distinct (year, month) of valid month requests."""
    return (validate_report_requests(requests)
            .where(F.col("valid") & (F.col("kind") == "month"))
            .select("year", "month").distinct())


def year_periods(requests: DataFrame) -> DataFrame:
    """Distinct resolved years of valid year requests."""
    return (validate_report_requests(requests)
            .where(F.col("valid") & (F.col("kind") == "year"))
            .select("year").distinct())


def month_spans(periods: DataFrame, as_of: dt.date) -> DataFrame:
    """Resolve (year, month) periods into this-year and last-year spans.

    Current month: 1st through as_of against the 1st through the same day of month a
    year earlier, clamped to that month's end.  Otherwise whole months.
    """
    asof = F.lit(as_of)
    start = first_of_month(F.col("year"), F.col("month"))
    current = (F.col("year") == as_of.year) & (F.col("month") == as_of.month)
    last_start = F.add_months(start, -12)
    return periods.select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        current.alias("is_current"),
        start.alias("this_start"),
        F.when(current, F.date_add(asof, 1)).otherwise(F.add_months(start, 1)).alias("this_end"),
        last_start.alias("last_start"),
        F.when(current, day_after_year_earlier(asof)).otherwise(F.add_months(start, -11)).alias("last_end"),
    )


def year_spans(periods: DataFrame, as_of: dt.date) -> DataFrame:
    """Resolve years into year-to-date (current year) or whole-year spans."""
    asof = F.lit(as_of)
    start = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    current = F.col("year") == as_of.year
    return periods.select(
        F.col("year").cast("int").alias("year"), current.alias("is_current"),
        start.alias("this_start"),
        F.when(current, F.date_add(asof, 1)).otherwise(F.add_months(start, 12)).alias("this_end"),
        F.add_months(start, -12).alias("last_start"),
        F.when(current, day_after_year_earlier(asof)).otherwise(start).alias("last_end"),
    )


def span_days(spans: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per day of each span side: ``(*id_cols, side, day)``.

    Turns the range condition ``start <= day < end`` into an equi-join on ``day``.  The
    result is bounded by the number of periods times 2 x 366 days.
    """
    def side(name: str, lo: str, hi: str) -> DataFrame:
        return spans.where(F.col(hi) > F.col(lo)).select(
            *id_cols, F.lit(name).alias("side"),
            F.explode(F.sequence(F.col(lo), F.date_sub(F.col(hi), 1))).alias("day"))
    return side("this", "this_start", "this_end").unionByName(side("last_year", "last_start", "last_end"))


def all_span_days(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Days of every month and year span of the valid requests.

    Columns: period_kind, year, month (NULL for years), side, day.
    """
    months = span_days(month_spans(month_periods(requests), as_of), ["year", "month"])
    years = span_days(year_spans(year_periods(requests), as_of), ["year"])
    return (months.select(F.lit("month").alias("period_kind"), "year", "month", "side", "day")
            .unionByName(years.select(F.lit("year").alias("period_kind"), "year",
                                      F.lit(None).cast("int").alias("month"), "side", "day")))


def assign_period_spans(day_energies: DataFrame, requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Tag each device-day with every requested span side holding it.

    The span-day table is small and bounded, so it is broadcast; the device-days stream
    through without a shuffle.
    """
    days = all_span_days(requests, as_of)
    return (day_energies.join(F.broadcast(days), "day")
            .select("inverter_sn", "day", "period_kind", "year", "month", "side", "energy_kwh"))


def rows_on_days(table: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of a table with a ``day`` that is in ``days``.

    On a month-partitioned table the join also matches the partition column, so Spark reads
    only the months that hold a wanted day.
    """
    wanted = days.select("day").where(F.col("day").isNotNull()).distinct()
    keys = ["day"]
    if "month_start" in table.columns:
        wanted, keys = wanted.withColumn("month_start", F.trunc("day", "month")), ["month_start", "day"]
    return table.join(F.broadcast(wanted), keys, "left_semi")


def readings_on_days(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Readings whose local day is in ``days`` (a bounded table of dates).

    A broadcast left-semi join filters rows map-side, so a rollup of the result
    shuffles only the requested days instead of all history.  The reading key includes
    the time, so every copy of a key shares its day and deduplication stays exact.
    """
    return rows_on_days(with_day(readings), days)


def readings_in_month_spans(readings: DataFrame, requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Readings on the days of any valid month request's spans (both sides)."""
    return readings_on_days(readings, span_days(month_spans(month_periods(requests), as_of), ["year", "month"]))


def readings_in_year_spans(readings: DataFrame, requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Readings on the days of any valid year request's spans (both sides)."""
    return readings_on_days(readings, span_days(year_spans(year_periods(requests), as_of), ["year"]))


def readings_in_all_spans(readings: DataFrame, requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Readings on the days of any valid month or year request's spans."""
    return readings_on_days(readings, all_span_days(requests, as_of))

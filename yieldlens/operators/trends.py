"""Long-term views of each inverter: against its peers, over its lifetime, its use of the
grid, and what it produced while it was silent.

All windows here run over one inverter's days or months, so they are bounded by the length
of the history, not by the number of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlens.functions.numeric import delta_pct
from yieldlens.operators.energy import with_year_month
from yieldlens.operators.medians import exact_median
from yieldlens.operators.readings import dedup_readings
from yieldlens.schemas import READING_COLUMNS

# Width of the cells, in kWh per kW, among which a day's median is looked for.
YIELD_CELL = 0.01
KWH = "decimal(12,2)"


def peer_yield_by_day(yields: DataFrame) -> DataFrame:
    """``day`` and ``peer_yield``, the exact median of ``per_kw`` over all its rows."""
    return exact_median(yields, ("day",), "per_kw", YIELD_CELL, few_groups=True).select("day", F.col("median").alias("peer_yield"))


def with_peer_yield(daily: DataFrame, devices: DataFrame) -> DataFrame:
    """Day energies of inverters of known capacity ``kw``, with ``per_kw`` and the day's ``peer_yield``."""
    rated = devices.where("capacity_kw > 0").select("inverter_sn", F.col("capacity_kw").cast("double").alias("kw"))
    yields = (daily.where("energy_kwh is not null").join(rated, "inverter_sn")
              .withColumn("per_kw", F.col("energy_kwh").cast("double") / F.col("kw")))
    return yields.join(F.broadcast(peer_yield_by_day(yields)), "day")


def peer_performance_by_month(daily: DataFrame, devices: DataFrame) -> DataFrame:
    """Per inverter and month: its energy against what its peers made per kW on the same days.

    Bad weather lowers the peers too, so a low ``performance`` points at the inverter: dirt,
    shade, ageing or a failed string.  Inverters without a known capacity take no part.
    """
    months = (with_year_month(with_peer_yield(daily, devices)).groupBy("inverter_sn", "year", "month")
              .agg(F.count(F.lit(1)).alias("days"), F.sum("energy_kwh").cast("double").alias("energy_kwh"),
                   F.sum(F.col("peer_yield") * F.col("kw")).alias("expected_kwh")))
    return months.withColumn("performance", F.when(F.col("expected_kwh") > 0,
                                                   F.col("energy_kwh") / F.col("expected_kwh")))


def degradation_rate(daily: DataFrame, devices: DataFrame) -> DataFrame:
    """Per inverter: its performance against its peers as a share of a year earlier.

    Each day is compared with the same day of the last year; February 29 has none.
    ``yearly_ratio`` is the median of the ``pairs`` ratios: 0.98 means that 2 % of the output
    is lost in a year.  With about 95 % confidence the true value lies between ``low`` and
    ``high``, two of the ratios in order, so single odd days do not matter.
    """
    performance = (with_peer_yield(daily, devices).where("peer_yield > 0")
                   .select("inverter_sn", F.year("day").alias("year"), F.month("day").alias("month"), F.dayofmonth("day").alias("date"),
                           (F.col("energy_kwh").cast("double") / (F.col("peer_yield") * F.col("kw"))).alias("now")))
    years = Window.partitionBy("inverter_sn", "month", "date").orderBy("year")
    pairs = (performance.withColumn("before", F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("now").over(years)))
             .where("before > 0"))
    ratios = (pairs.groupBy("inverter_sn").agg(F.array_sort(F.collect_list(F.col("now") / F.col("before"))).alias("ratios"))
              .withColumn("pairs", F.size("ratios").cast("bigint")))

    def at(rank: str) -> Column:
        return F.expr(f"element_at(ratios, cast({rank} as int))")

    return ratios.select(
        "inverter_sn", "pairs", ((at("floor((pairs + 1) / 2)") + at("floor(pairs / 2) + 1")) / 2).alias("yearly_ratio"),
        at("greatest(1, floor(pairs / 2 - sqrt(pairs)))").alias("low"),
        at("least(pairs, ceil(pairs / 2 + sqrt(pairs)) + 1)").alias("high"))


def lifetime_energy_trend(daily: DataFrame) -> DataFrame:
    """Per inverter and month since its first reading: energy to date, and the last twelve
    months against the twelve before.

    Whole years are compared, so seasons cancel out and slow degradation shows.
    """
    months = (daily.groupBy("inverter_sn", F.trunc("day", "month").alias("first_day"))
              .agg(F.sum("energy_kwh").alias("kwh"), F.count("energy_kwh").alias("n")))
    every = (months.groupBy("inverter_sn").agg(F.min("first_day").alias("since"), F.max("first_day").alias("until"))
             .select("inverter_sn", F.explode(F.expr("sequence(since, until, interval 1 month)")).alias("first_day")))
    history = Window.partitionBy("inverter_sn").orderBy("first_day")
    year = history.rowsBetween(-11, 0)
    sums = (every.join(months, ["inverter_sn", "first_day"], "left")
            .withColumn("kwh", F.coalesce("kwh", F.lit(0).cast("decimal(20,2)")))
            .withColumn("lifetime_kwh", F.sum("kwh").over(history).cast("double"))
            .withColumn("year_kwh", F.when(F.row_number().over(history) >= 12, F.sum("kwh").over(year)).cast("double"))
            .withColumn("year_days", F.coalesce(F.sum("n").over(year), F.lit(0)))
            .withColumn("prior_year_kwh", F.lag("year_kwh", 12).over(history)))
    return with_year_month(sums, "first_day").select(
        "inverter_sn", "year", "month", F.col("kwh").cast("double").alias("month_kwh"), "lifetime_kwh", "year_kwh",
        "year_days", "prior_year_kwh", delta_pct(F.col("year_kwh"), F.col("prior_year_kwh")).alias("delta_pct"))


def self_consumption_by_month(readings: DataFrame) -> DataFrame:
    """Per inverter and month: energy produced, fed into the grid, drawn from it and used on
    the spot, from the lifetime counters of the months' last complete readings.

    A month without a complete reading is counted in the next one that has one; ``since``
    tells from when a row counts.
    """
    counters = {"produced_kwh": "yield_total_kwh", "exported_kwh": "feedin_energy", "imported_kwh": "consume_energy"}
    complete = dedup_readings(readings, tuple(counters.values())).dropna(subset=list(counters.values()))
    closing = (with_year_month(complete).groupBy("inverter_sn", "year", "month")
               .agg(F.max(F.struct("upload_time", "sn", *counters.values())).alias("at")))
    before = F.lag("at").over(Window.partitionBy("inverter_sn").orderBy("year", "month"))
    used = F.col("self_used_kwh").cast("double")
    produced, needed = F.col("produced_kwh").cast("double"), used + F.col("imported_kwh").cast("double")
    return (closing.withColumn("before", before).where("before is not null")
            .select("inverter_sn", "year", "month", F.col("before.upload_time").alias("since"),
                    *[(F.col(f"at.{c}") - F.col(f"before.{c}")).cast(KWH).alias(name) for name, c in counters.items()])
            .withColumn("self_used_kwh", (F.col("produced_kwh") - F.col("exported_kwh")).cast(KWH))
            .withColumn("self_use_share", F.when(produced > 0, used / produced))
            .withColumn("self_sufficiency", F.when(needed > 0, used / needed)))


def string_losses_by_month(readings: DataFrame) -> DataFrame:
    """Per inverter, month and panel string: its share of the DC power, against a year earlier.

    The same month has the same sun, so a ``ratio`` well below 1 marks a string that fell behind
    the others: dirt, shade or a dead panel.  An inverter has the strings that it ever reported,
    and readings that lack one of them do not count.
    """
    powers = [f"powerdc{i}" for i in range(1, 5)]
    log = dedup_readings(readings, READING_COLUMNS)
    month = (with_year_month(log.withColumn("complete", F.array(*[F.isnotnull(c) for c in powers])))
             .groupBy("inverter_sn", "year", "month", "complete")
             .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in powers]).alias("power")))
    # Which strings a reading has takes at most 16 forms, so little is left to sort here.
    has = F.array(*[F.max(F.col("complete")[i]).over(Window.partitionBy("inverter_sn")) for i in range(4)])
    full = month.withColumn("has", has).where("complete = has and exists(has, h -> h)")
    total = F.aggregate("power", F.lit(0).cast("decimal(38,2)"), lambda s, p: (s + F.coalesce(p, F.lit(0))).cast("decimal(38,2)"))
    shares = (full.withColumn("total", total).select("*", F.posexplode("power").alias("i", "own")).where("own is not null")
              .withColumn("share", F.when(F.col("total") > 0, F.col("own").cast("double") / F.col("total").cast("double"))))
    years = Window.partitionBy("inverter_sn", "month", "i").orderBy("year")
    before = F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("share").over(years))
    return (shares.withColumn("share_last_year", before)
            .select("inverter_sn", "year", "month", (F.col("i") + 1).alias("string_no"), F.col("n").alias("readings"), "share", "share_last_year",
                    F.when(F.col("share_last_year") > 0, F.col("share") / F.col("share_last_year")).alias("ratio")))


def outage_energy(readings: DataFrame) -> DataFrame:
    """Energy made during each run of days without readings, from the lifetime counter.

    The counter at midnight after the gap is the first reading's lifetime energy less what
    it had made that day.
    """
    total, today = F.col("yield_total_kwh"), F.col("yield_today_kwh")
    days = (dedup_readings(readings, ("yield_today_kwh", "yield_total_kwh")).groupBy("inverter_sn", "day")
            .agg(F.max(F.when(total.isNotNull(), F.struct("upload_time", "sn", total.alias("kwh")))).alias("last"),
                 F.min(F.when(total.isNotNull() & today.isNotNull(),
                              F.struct("upload_time", "sn", (total - today).alias("kwh")))).alias("first")))
    by_day = Window.partitionBy("inverter_sn").orderBy("day")
    gaps = (days.withColumn("heard", F.lag("day").over(by_day)).withColumn("before", F.lag("last").over(by_day))
            .where(F.datediff("day", "heard") > 1))
    return gaps.select(
        "inverter_sn", F.date_add("heard", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "heard") - 1).cast("int").alias("gap_days"),
        F.col("before.kwh").cast(KWH).alias("before_kwh"), F.col("first.kwh").cast(KWH).alias("after_kwh"),
        (F.col("first.kwh") - F.col("before.kwh")).cast(KWH).alias("outage_kwh"))

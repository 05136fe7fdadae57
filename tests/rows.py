"""Builders for small hand-made tables used by the tests.

Serials, times, values and clients built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from yieldlens.schemas import DAILY_SCHEMA, LOGIN_ATTEMPTS_SCHEMA, READING_COLUMNS, READINGS_SCHEMA

RX = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def dec(v) -> Decimal | None:
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def readings(spark: SparkSession, rows: list[tuple], inverter: str = "INV1", sn: str = "LOG1") -> DataFrame:
    """Rows are (upload_time, power, counter) or (upload_time, power, counter, inverter,
    sn, received_at)."""
    out = []
    for i, r in enumerate(rows):
        up, power, counter = r[:3]
        inv = r[3] if len(r) > 3 else inverter
        logger = r[4] if len(r) > 4 else sn
        rx = r[5] if len(r) > 5 else RX + dt.timedelta(seconds=i)
        values = {c: None for c in READING_COLUMNS}
        values.update(inverter_sn=inv, sn=logger, upload_time=ts(up), ac_power_w=dec(power),
                      yield_today_kwh=dec(counter), yield_total_kwh=dec(0), received_at=rx)
        out.append(tuple(values[c] for c in READING_COLUMNS))
    return spark.createDataFrame(out, READINGS_SCHEMA)


def daily(spark: SparkSession, rows: list[tuple], inverter: str = "INV1") -> DataFrame:
    """Rows are (day, energy) or (day, energy, inverter)."""
    out = [(r[2] if len(r) > 2 else inverter, d(r[0]), dec(r[1]), dec(0), 1, RX) for r in rows]
    return spark.createDataFrame(out, DAILY_SCHEMA)


def requests(spark: SparkSession, rows: list[tuple], as_of: str = "2026-06-10") -> DataFrame:
    """Rows are (kind, year, month)."""
    out = [(i + 1, k, y, m, d(as_of)) for i, (k, y, m) in enumerate(rows)]
    return spark.createDataFrame(out, "request_id bigint, kind string, year int, month int, as_of date")


def attempts(spark: SparkSession, rows: list[tuple], client: str = "c1") -> DataFrame:
    """Rows are (seconds, ok) or (seconds, ok, client); attempt ids follow row order."""
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    out = [(i + 1, r[2] if len(r) > 2 else client, base + dt.timedelta(seconds=r[0]), r[1], None)
           for i, r in enumerate(rows)]
    return spark.createDataFrame(out, LOGIN_ATTEMPTS_SCHEMA)

"""Clock offsets on small rows.  Serials and times are made up for the test."""

import datetime as dt

from tests import rows
from yieldlens.operators.health import clock_offsets


def _arrived(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_clocks_are_judged_on_the_wall_clock_of_their_zone(spark):
    log = [("2026-03-28 12:00:00", 1, 1, "good", "L", _arrived("2026-03-28 11:02:00")),  # before summer time
           ("2026-03-30 12:00:00", 1, 1, "good", "L", _arrived("2026-03-30 10:04:00")),
           ("2026-03-30 12:00:00", 2, 2, "good", "L", _arrived("2026-04-09 10:04:00")),  # a later copy
           ("2026-07-01 12:00:00", 1, 1, "slow", "L", _arrived("2026-07-01 11:00:00")),
           ("2026-07-02 12:00:00", 1, 1, "slow", "L", _arrived("2026-07-02 11:00:10")),
           ("2026-07-03 12:00:00", 1, 1, "slow", "L", _arrived("2026-07-23 11:00:00")),  # arrives late
           ("2026-07-01 12:00:00", 1, 1, "lost", "L", _arrived("2026-07-01 11:00:00")),
           ("2026-07-01 12:00:00", 1, 1, "shift", "L", _arrived("2026-07-01 11:00:00")),
           ("2026-07-01 12:00:00", 1, 1, "unregistered", "L", _arrived("2026-07-01 11:00:00"))]
    devices = spark.createDataFrame([("good", "Europe/Berlin"), ("slow", "Europe/Berlin"), ("lost", "Europe/Nowhere"), ("shift", "+02:00")],
                                    "inverter_sn string, time_zone string")
    got = {r.inverter_sn: tuple(r)[1:] for r in clock_offsets(rows.readings(spark, log), devices).collect()}
    assert got == {"good": (2026, 3, 2, -180.0, False), "slow": (2026, 7, 3, -3610.0, True),
                   "lost": (2026, 7, 1, None, None), "shift": (2026, 7, 1, None, None)}

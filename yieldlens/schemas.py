"""Column names and types shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

ENERGY = T.DecimalType(10, 2)

# Natural key of a stored reading.
READING_KEY = ("inverter_sn", "sn", "upload_time")

# Decimal measures of a reading, in stored column order.
MEASURE_COLUMNS = (
    "ac_power_w", "yield_today_kwh", "yield_total_kwh", "feedin_power",
    "feedin_power_m2", "feedin_energy", "consume_energy", "soc", "bat_power",
    "peps1", "peps2", "peps3", "powerdc1", "powerdc2", "powerdc3", "powerdc4",
)

# Stored columns of the readings table, in order.
READING_COLUMNS = (
    "inverter_sn", "sn", "upload_time", "utc_time", *MEASURE_COLUMNS,
    "inverter_type", "inverter_status", "bat_status", "received_at",
)

READINGS_SCHEMA = T.StructType(
    [T.StructField("inverter_sn", T.StringType()), T.StructField("sn", T.StringType()),
     T.StructField("upload_time", T.TimestampNTZType()), T.StructField("utc_time", T.TimestampType())]
    + [T.StructField(c, ENERGY) for c in MEASURE_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in ("inverter_type", "inverter_status", "bat_status")]
    + [T.StructField("received_at", T.TimestampType())]
)

# Vendor payload member names (camelCase, case-sensitive) and the reading column each
# one fills.
PAYLOAD_MEMBERS = {
    "inverterSN": "inverter_sn",
    "sn": "sn",
    "uploadTime": "upload_time",
    "utcDateTime": "utc_time",
    "acpower": "ac_power_w",
    "yieldtoday": "yield_today_kwh",
    "yieldtotal": "yield_total_kwh",
    "feedinpower": "feedin_power",
    "feedinpowerM2": "feedin_power_m2",
    "feedinenergy": "feedin_energy",
    "consumeenergy": "consume_energy",
    "soc": "soc",
    "batPower": "bat_power",
    "peps1": "peps1",
    "peps2": "peps2",
    "peps3": "peps3",
    "powerdc1": "powerdc1",
    "powerdc2": "powerdc2",
    "powerdc3": "powerdc3",
    "powerdc4": "powerdc4",
    "inverterType": "inverter_type",
    "inverterStatus": "inverter_status",
    "batStatus": "bat_status",
}

# Landed payload line: the raw text, when it arrived and the file it came from.
PAYLOAD_LINES_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

DAILY_SCHEMA = T.StructType([
    T.StructField("inverter_sn", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("energy_kwh", ENERGY),
    T.StructField("peak_acpower", ENERGY),
    T.StructField("samples", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

LOGIN_ATTEMPTS_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("client", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("username", T.StringType()),
])

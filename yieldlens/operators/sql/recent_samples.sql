-- Readings from midnight of 2026-11-26 (2026-12-31 minus 35 days) on, with no upper bound.
SELECT inverter_sn, sn, upload_time, utc_time, ac_power_w, yield_today_kwh, yield_total_kwh, feedin_power,
       feedin_power_m2, feedin_energy, consume_energy, soc, bat_power, peps1, peps2, peps3, powerdc1, powerdc2,
       powerdc3, powerdc4, inverter_type, inverter_status, bat_status, received_at
FROM readings WHERE upload_time >= TIMESTAMP '2026-11-26 00:00:00'

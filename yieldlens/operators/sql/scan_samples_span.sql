-- Raw readings of the half-open span [2026-06-01, 2026-07-01).
SELECT inverter_sn, sn, upload_time, CAST(upload_time AS DATE) AS day, ac_power_w, yield_today_kwh
FROM readings WHERE upload_time >= TIMESTAMP '2026-06-01 00:00:00' AND upload_time < TIMESTAMP '2026-07-01 00:00:00'

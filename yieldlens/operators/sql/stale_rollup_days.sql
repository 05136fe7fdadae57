-- Stored device-days before 2026-11-26 (the nightly window of 2026-12-31) whose stored
-- energy is below, or NULL against, what the readings give.
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
),
fresh AS (SELECT inverter_sn, day, max(yield_today_kwh) AS energy_kwh FROM deduped GROUP BY inverter_sn, day)
SELECT s.inverter_sn, s.day, s.energy_kwh AS stored_energy_kwh, f.energy_kwh AS fresh_energy_kwh,
       CAST(f.energy_kwh - coalesce(s.energy_kwh, 0) AS DECIMAL(11, 2)) AS missing_kwh
FROM daily_yield s JOIN fresh f ON f.inverter_sn = s.inverter_sn AND f.day = s.day
WHERE s.day < DATE '2026-11-26' AND f.energy_kwh IS NOT NULL
  AND (s.energy_kwh IS NULL OR s.energy_kwh < f.energy_kwh)

-- Stored, live and shown energy of 2026-12-20 per inverter.
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
),
daily AS (
    SELECT inverter_sn, day, max(yield_today_kwh) AS energy_kwh,
           max(ac_power_w) AS peak_acpower, count(*) AS samples
    FROM deduped GROUP BY inverter_sn, day
),
devs AS (SELECT inverter_sn FROM daily_yield UNION SELECT inverter_sn FROM readings),
live AS (SELECT inverter_sn, energy_kwh FROM daily WHERE day = DATE '2026-12-20' AND energy_kwh IS NOT NULL),
stored AS (SELECT inverter_sn, energy_kwh FROM daily_yield WHERE day = DATE '2026-12-20')
SELECT v.inverter_sn, s.energy_kwh AS stored_kwh, l.energy_kwh AS live_kwh, coalesce(l.energy_kwh, s.energy_kwh) AS shown_kwh
FROM devs v LEFT JOIN stored s USING (inverter_sn) LEFT JOIN live l USING (inverter_sn)

-- Device-days up to 2026-12-20 where stored energy and readings disagree.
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
f AS (SELECT * FROM daily WHERE day <= DATE '2026-12-20'),
s AS (SELECT * FROM daily_yield WHERE day <= DATE '2026-12-20'),
j AS (SELECT coalesce(f.inverter_sn, s.inverter_sn) AS inverter_sn, coalesce(f.day, s.day) AS day,
             CASE WHEN s.inverter_sn IS NULL THEN 'missing_in_store'
                  WHEN f.inverter_sn IS NULL THEN 'no_readings'
                  WHEN s.energy_kwh IS DISTINCT FROM f.energy_kwh THEN 'changed' END AS kind,
             s.energy_kwh AS stored_energy_kwh, f.energy_kwh AS fresh_energy_kwh, s.samples AS stored_samples,
             f.samples AS fresh_samples
      FROM f FULL JOIN s ON f.inverter_sn = s.inverter_sn AND f.day = s.day)
SELECT * FROM j WHERE kind IS NOT NULL

-- The stored daily table after merging a full-history rollup (run at 2027-01-01 00:30 UTC).
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
),
fresh AS (
    SELECT inverter_sn, day, max(yield_today_kwh) AS energy_kwh, max(ac_power_w) AS peak_acpower, count(*) AS samples
    FROM deduped  GROUP BY inverter_sn, day
),
merged AS (
    SELECT coalesce(f.inverter_sn, s.inverter_sn) AS inverter_sn, coalesce(f.day, s.day) AS day,
           CASE WHEN f.inverter_sn IS NULL THEN s.energy_kwh ELSE f.energy_kwh END AS energy_kwh,
           CASE WHEN f.inverter_sn IS NULL THEN s.peak_acpower ELSE f.peak_acpower END AS peak_acpower,
           CASE WHEN f.inverter_sn IS NULL THEN s.samples ELSE f.samples END AS samples,
           CASE WHEN s.inverter_sn IS NULL THEN 'inserted'
                WHEN f.inverter_sn IS NULL THEN 'retained'
                WHEN s.energy_kwh IS DISTINCT FROM f.energy_kwh OR s.peak_acpower IS DISTINCT FROM f.peak_acpower
                     OR s.samples IS DISTINCT FROM f.samples THEN 'updated'
                ELSE 'unchanged' END AS action,
           s.updated_at AS stored_updated_at
    FROM fresh f FULL JOIN daily_yield s ON f.inverter_sn = s.inverter_sn AND f.day = s.day
)
SELECT inverter_sn, day, energy_kwh, peak_acpower, samples,
       CASE WHEN action IN ('inserted', 'updated') THEN TIMESTAMPTZ '2027-01-01 00:30:00+00' ELSE stored_updated_at END AS updated_at
FROM merged

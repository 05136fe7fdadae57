-- Daily rollup: per inverter and local day, the largest counter, largest power and
-- the number of deduplicated readings.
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
)
SELECT inverter_sn, day, energy_kwh, peak_acpower, samples FROM daily

-- Energy per registered site and day; unregistered inverters form the NULL site.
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
SELECT v.site_id, d.day, CAST(coalesce(sum(d.energy_kwh), 0) AS DOUBLE) AS energy_kwh, count(*) AS devices_reporting
FROM daily d LEFT JOIN devices v ON v.inverter_sn = d.inverter_sn GROUP BY v.site_id, d.day

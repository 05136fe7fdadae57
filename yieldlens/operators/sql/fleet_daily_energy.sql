-- Fleet energy per local day as the sum of each inverter's own daily maximum.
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
SELECT day, CAST(coalesce(sum(energy_kwh), 0) AS DOUBLE) AS energy_kwh, count(*) AS devices_reporting,
       count(energy_kwh) AS devices_with_energy, CAST(max(energy_kwh) AS DOUBLE) AS largest_device_kwh
FROM daily GROUP BY day

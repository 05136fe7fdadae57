-- Monthly energy per inverter: sum of daily maxima, coverage, readings and peak.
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
SELECT inverter_sn, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(coalesce(sum(energy_kwh), 0) AS DOUBLE) AS energy_kwh, count(energy_kwh) AS days_with_energy,
       CAST(sum(samples) AS BIGINT) AS samples, max(peak_acpower) AS peak_acpower
FROM daily GROUP BY ALL

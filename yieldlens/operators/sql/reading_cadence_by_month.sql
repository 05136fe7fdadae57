-- Reading density per inverter and month.
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST, utc_time NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
)
SELECT inverter_sn, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS readings,
       count(DISTINCT day) AS reporting_days, count(*) / count(DISTINCT day) AS per_day, count(utc_time) AS with_utc
FROM deduped GROUP BY ALL

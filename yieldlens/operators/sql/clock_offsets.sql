-- Median time from a reading's arrival to its own time, per registered inverter and month.
WITH arrivals AS (
    SELECT inverter_sn, sn, upload_time, min(received_at) AS received_at FROM readings GROUP BY ALL
),
offsets AS (
    SELECT inverter_sn, CAST(year(upload_time) AS INTEGER) AS year, CAST(month(upload_time) AS INTEGER) AS month,
           (epoch_us(upload_time) - epoch_us(timezone(time_zone, received_at))) / 1e6 AS off
    FROM arrivals JOIN devices USING (inverter_sn)
)
SELECT inverter_sn, year, month, count(*) AS readings, median(off) AS offset_s, abs(median(off)) > 900 AS wrong
FROM offsets GROUP BY ALL

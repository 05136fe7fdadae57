-- Runs of days without readings inside each inverter's reporting history.
WITH d AS (SELECT DISTINCT inverter_sn, CAST(upload_time AS DATE) AS day FROM readings),
g AS (SELECT inverter_sn, day, lag(day) OVER (PARTITION BY inverter_sn ORDER BY day) AS prev FROM d)
SELECT inverter_sn, CAST(prev + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end,
       CAST(day - prev - 1 AS INTEGER) AS gap_days
FROM g WHERE day - prev > 1

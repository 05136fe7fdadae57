-- Device-days with readings whose day is more than 35 days before their UTC arrival date.
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
),
l AS (SELECT inverter_sn, day, CAST(timezone('UTC', received_at) AS DATE) - day AS delay FROM deduped)
SELECT inverter_sn, day, count(*) AS late_readings, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM l WHERE delay > 35 GROUP BY inverter_sn, day

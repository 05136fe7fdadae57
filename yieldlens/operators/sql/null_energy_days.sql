-- Device-days with readings but no non-NULL counter.
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
)
SELECT inverter_sn, day, count(*) AS samples, count(*) FILTER (WHERE ac_power_w IS NULL) AS power_nulls
FROM deduped GROUP BY inverter_sn, day HAVING count(yield_today_kwh) = 0

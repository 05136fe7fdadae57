-- Device-days on which the daily counter dropped below the previous non-NULL reading.
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
),
o AS (SELECT inverter_sn, day, upload_time, sn, yield_today_kwh,
             lag(yield_today_kwh) OVER (PARTITION BY inverter_sn, day ORDER BY upload_time, sn) AS prev,
             row_number() OVER (PARTITION BY inverter_sn, day ORDER BY upload_time DESC, sn DESC) AS from_end
      FROM deduped WHERE yield_today_kwh IS NOT NULL)
SELECT inverter_sn, day, count(*) FILTER (WHERE yield_today_kwh < prev) AS drops, max(yield_today_kwh) AS max_kwh,
       max(CASE WHEN from_end = 1 THEN yield_today_kwh END) AS last_kwh
FROM o GROUP BY inverter_sn, day HAVING count(*) FILTER (WHERE yield_today_kwh < prev) > 0

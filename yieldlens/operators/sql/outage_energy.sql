-- Lifetime counter before and after each run of days without readings.
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST, yield_total_kwh NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
),
days AS (SELECT DISTINCT inverter_sn, day FROM deduped),
gaps AS (SELECT inverter_sn, day AS after_day, lag(day) OVER (PARTITION BY inverter_sn ORDER BY day) AS before_day FROM days),
found AS (
    SELECT g.*,
           (SELECT yield_total_kwh FROM deduped d WHERE d.inverter_sn = g.inverter_sn AND d.day = g.before_day
                AND yield_total_kwh IS NOT NULL ORDER BY upload_time DESC, sn DESC LIMIT 1) AS before_kwh,
           (SELECT yield_total_kwh - yield_today_kwh FROM deduped d WHERE d.inverter_sn = g.inverter_sn AND d.day = g.after_day
                AND yield_total_kwh IS NOT NULL AND yield_today_kwh IS NOT NULL ORDER BY upload_time, sn LIMIT 1) AS after_kwh
    FROM gaps g WHERE after_day - before_day > 1
)
SELECT inverter_sn, CAST(before_day + 1 AS DATE) AS gap_start, CAST(after_day - 1 AS DATE) AS gap_end,
       CAST(after_day - before_day - 1 AS INTEGER) AS gap_days, before_kwh, after_kwh, after_kwh - before_kwh AS outage_kwh
FROM found

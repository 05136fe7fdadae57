-- Live energy of 2026-12-31 per inverter, NULL for inverters silent that day.
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
)
SELECT d.inverter_sn, max(CASE WHEN day = DATE '2026-12-31' THEN yield_today_kwh END) AS energy_kwh
FROM deduped d GROUP BY d.inverter_sn

-- Newest deduplicated reading per inverter (largest upload_time, then sn) and its power.
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
)
SELECT inverter_sn, upload_time, sn, ac_power_w FROM (
    SELECT *, row_number() OVER (PARTITION BY inverter_sn ORDER BY upload_time DESC, sn DESC) AS pos
    FROM deduped) WHERE pos = 1

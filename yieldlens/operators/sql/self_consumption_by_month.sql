-- Differences of the lifetime counters between the last complete readings of an inverter's months.
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST, yield_total_kwh NULLS LAST,
                                           feedin_energy NULLS LAST, consume_energy NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
),
closing AS (
    SELECT inverter_sn, year(day) AS year, month(day) AS month, upload_time, yield_total_kwh AS y, feedin_energy AS f, consume_energy AS c
    FROM deduped WHERE yield_total_kwh IS NOT NULL AND feedin_energy IS NOT NULL AND consume_energy IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inverter_sn, year(day), month(day) ORDER BY upload_time DESC, sn DESC) = 1
),
steps AS (
    SELECT inverter_sn, year, month, lag(upload_time) OVER w AS since, y - lag(y) OVER w AS produced_kwh,
           f - lag(f) OVER w AS exported_kwh, c - lag(c) OVER w AS imported_kwh
    FROM closing WINDOW w AS (PARTITION BY inverter_sn ORDER BY year, month)
)
SELECT *, produced_kwh - exported_kwh AS self_used_kwh,
       CASE WHEN produced_kwh > 0 THEN CAST(produced_kwh - exported_kwh AS DOUBLE) / produced_kwh END AS self_use_share,
       CASE WHEN produced_kwh - exported_kwh + imported_kwh > 0
            THEN CAST(produced_kwh - exported_kwh AS DOUBLE) / (produced_kwh - exported_kwh + imported_kwh) END AS self_sufficiency
FROM steps WHERE since IS NOT NULL

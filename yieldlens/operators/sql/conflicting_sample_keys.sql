-- Reading keys stored with at least two distinct versions of their values.
WITH versions AS (
    SELECT DISTINCT inverter_sn, sn, upload_time, utc_time, ac_power_w, yield_today_kwh, yield_total_kwh,
           feedin_power, feedin_power_m2, feedin_energy, consume_energy, soc, bat_power, peps1, peps2, peps3,
           powerdc1, powerdc2, powerdc3, powerdc4, inverter_type, inverter_status, bat_status FROM readings
),
vc AS (SELECT inverter_sn, sn, upload_time, count(*) AS version_count FROM versions GROUP BY ALL),
kept AS (
    SELECT inverter_sn, sn, upload_time, yield_today_kwh AS kept_yield_today_kwh FROM (
        SELECT *, row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                     ORDER BY received_at, yield_today_kwh NULLS LAST) AS pos FROM readings)
    WHERE pos = 1
),
k AS (SELECT inverter_sn, sn, upload_time, count(*) AS row_count, min(yield_today_kwh) AS min_yield_today_kwh,
             max(yield_today_kwh) AS max_yield_today_kwh, min(received_at) AS first_received_at
      FROM readings GROUP BY ALL)
SELECT k.inverter_sn, k.sn, k.upload_time, row_count, version_count, min_yield_today_kwh, max_yield_today_kwh,
       first_received_at, kept_yield_today_kwh
FROM k JOIN vc USING (inverter_sn, sn, upload_time) JOIN kept USING (inverter_sn, sn, upload_time)
WHERE version_count >= 2

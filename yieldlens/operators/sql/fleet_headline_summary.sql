-- The headline card for the whole fleet as of 2026-12-31: every inverter's own figures summed.
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
),
daily AS (
    SELECT inverter_sn, day, max(yield_today_kwh) AS energy_kwh,
           max(ac_power_w) AS peak_acpower, count(*) AS samples
    FROM deduped GROUP BY inverter_sn, day
),
latest AS (
    SELECT inverter_sn, ac_power_w FROM (
        SELECT *, row_number() OVER (PARTITION BY inverter_sn ORDER BY upload_time DESC, sn DESC) AS pos
        FROM deduped) WHERE pos = 1
),
sums AS (
    SELECT inverter_sn,
           CAST(coalesce(max(CASE WHEN day = DATE '2026-12-31' THEN energy_kwh END), 0) AS DOUBLE) AS today_kwh,
           CAST(coalesce(sum(CASE WHEN day BETWEEN DATE '2026-12-01' AND DATE '2026-12-31' THEN energy_kwh END), 0) AS DOUBLE) AS this_v,
           CAST(coalesce(sum(CASE WHEN day BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' THEN energy_kwh END), 0) AS DOUBLE) AS last_v
    FROM daily GROUP BY inverter_sn
),
x AS (SELECT *, (this_v - last_v) / last_v * 100 AS x FROM sums),
per_device AS (
    SELECT x.inverter_sn, CAST(l.ac_power_w AS DOUBLE) AS current_power_w, today_kwh, this_v, last_v
    FROM x LEFT JOIN latest l USING (inverter_sn)
),
fleet AS (
    SELECT count(*) AS devices, count(current_power_w) AS devices_with_power, sum(current_power_w) AS current_power_w,
           coalesce(sum(today_kwh), 0.0) AS today_kwh, coalesce(sum(this_v), 0.0) AS this_v,
           coalesce(sum(last_v), 0.0) AS last_v
    FROM per_device
),
y AS (SELECT *, (this_v - last_v) / last_v * 100 AS x FROM fleet)
SELECT devices, devices_with_power, current_power_w, today_kwh, this_v AS month_to_date_kwh,
       last_v AS month_to_date_last_year_kwh,
       CASE WHEN last_v > 0 THEN (
        CASE WHEN (x * 10) - floor(x * 10) = 0.5 AND (x * 2 - ((x * 10) - x * 8)) > 0 THEN floor(x * 10) + 1
             WHEN (x * 10) - floor(x * 10) = 0.5 AND (x * 2 - ((x * 10) - x * 8)) < 0 THEN floor(x * 10)
             ELSE round_even(x * 10, 0) END) / 10.0 + 0.0 END AS delta_pct
FROM y

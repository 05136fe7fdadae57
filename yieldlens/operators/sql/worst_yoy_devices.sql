-- The ten inverters whose month-to-date energy fell most against last year.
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
sums AS (
    SELECT inverter_sn,
           CAST(coalesce(sum(CASE WHEN day BETWEEN DATE '2026-12-01' AND DATE '2026-12-31' THEN energy_kwh END), 0) AS DOUBLE) AS this_v,
           CAST(coalesce(sum(CASE WHEN day BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' THEN energy_kwh END), 0) AS DOUBLE) AS last_v
    FROM daily GROUP BY inverter_sn
),
x AS (SELECT *, (this_v - last_v) / last_v * 100 AS x FROM sums),
d AS (SELECT inverter_sn, CASE WHEN last_v > 0 THEN (
        CASE WHEN (x * 10) - floor(x * 10) = 0.5 AND (x * 2 - ((x * 10) - x * 8)) > 0 THEN floor(x * 10) + 1
             WHEN (x * 10) - floor(x * 10) = 0.5 AND (x * 2 - ((x * 10) - x * 8)) < 0 THEN floor(x * 10)
             ELSE round_even(x * 10, 0) END) / 10.0 + 0.0 END AS delta_pct, this_v, last_v FROM x)
SELECT CAST(row_number() OVER (ORDER BY delta_pct, inverter_sn) AS INTEGER) AS rank, inverter_sn, delta_pct,
       this_v AS month_to_date_kwh, last_v AS month_to_date_last_year_kwh
FROM d WHERE delta_pct IS NOT NULL ORDER BY delta_pct, inverter_sn LIMIT 10

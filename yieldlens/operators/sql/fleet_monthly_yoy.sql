-- Fleet energy per month against the same month a year earlier.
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
m AS (SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
             CAST(coalesce(sum(energy_kwh), 0) AS DOUBLE) AS energy_kwh, count(DISTINCT inverter_sn) AS devices
      FROM daily GROUP BY ALL),
x AS (SELECT a.*, coalesce(b.energy_kwh, 0.0) AS last_v, a.energy_kwh AS this_v,
             (a.energy_kwh - coalesce(b.energy_kwh, 0.0)) / coalesce(b.energy_kwh, 0.0) * 100 AS x
      FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month)
SELECT year, month, energy_kwh, last_v AS last_year_kwh, CASE WHEN last_v > 0 THEN (
        CASE WHEN (x * 10) - floor(x * 10) = 0.5 AND (x * 2 - ((x * 10) - x * 8)) > 0 THEN floor(x * 10) + 1
             WHEN (x * 10) - floor(x * 10) = 0.5 AND (x * 2 - ((x * 10) - x * 8)) < 0 THEN floor(x * 10)
             ELSE round_even(x * 10, 0) END) / 10.0 + 0.0 END AS delta_pct, devices FROM x

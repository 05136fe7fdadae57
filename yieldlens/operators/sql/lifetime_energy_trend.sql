-- Energy to date and of the last twelve months per inverter and month, against the twelve before.
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
),
daily AS (SELECT inverter_sn, day, max(yield_today_kwh) AS energy_kwh FROM deduped GROUP BY inverter_sn, day),
ends AS (SELECT inverter_sn, date_trunc('month', min(day)) AS since, date_trunc('month', max(day)) AS until
         FROM daily GROUP BY inverter_sn),
months AS (SELECT inverter_sn, since, CAST(unnest(generate_series(since, until, INTERVAL 1 MONTH)) AS DATE) AS first_day FROM ends),
sums AS (
    SELECT m.inverter_sn, m.since, m.first_day,
           coalesce(sum(energy_kwh) FILTER (WHERE date_trunc('month', day) = m.first_day), 0) AS month_kwh,
           coalesce(sum(energy_kwh), 0) AS lifetime_kwh,
           coalesce(sum(energy_kwh) FILTER (WHERE day >= m.first_day - INTERVAL 11 MONTH), 0) AS year_kwh,
           count(energy_kwh) FILTER (WHERE day >= m.first_day - INTERVAL 11 MONTH) AS year_days
    FROM months m JOIN daily d ON d.inverter_sn = m.inverter_sn AND d.day < m.first_day + INTERVAL 1 MONTH
    GROUP BY ALL
),
years AS (SELECT * REPLACE (CASE WHEN since <= first_day - INTERVAL 11 MONTH THEN CAST(year_kwh AS DOUBLE) END AS year_kwh) FROM sums),
x AS (
    SELECT y.*, p.year_kwh AS prior_year_kwh, (y.year_kwh - p.year_kwh) / p.year_kwh * 100 AS x
    FROM years y LEFT JOIN years p ON p.inverter_sn = y.inverter_sn AND p.first_day = y.first_day - INTERVAL 12 MONTH
)
SELECT inverter_sn, year(first_day) AS year, month(first_day) AS month, CAST(month_kwh AS DOUBLE) AS month_kwh,
       CAST(lifetime_kwh AS DOUBLE) AS lifetime_kwh, year_kwh, year_days, prior_year_kwh,
       CASE WHEN prior_year_kwh > 0 THEN CASE WHEN (x * 10) - floor(x * 10) = 0.5 AND (x * 2 - ((x * 10) - x * 8)) > 0 THEN floor(x * 10) + 1
             WHEN (x * 10) - floor(x * 10) = 0.5 AND (x * 2 - ((x * 10) - x * 8)) < 0 THEN floor(x * 10)
             ELSE round_even(x * 10, 0) END / 10.0 + 0.0 END AS delta_pct
FROM x

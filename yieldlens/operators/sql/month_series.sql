-- Day series per inverter and valid requested month as of 2026-12-31.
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
), checked AS (
    SELECT kind, year, month,
           CASE WHEN kind IS NULL OR kind NOT IN ('month', 'year') THEN 'bad_kind'
                WHEN kind = 'month' AND (month IS NULL OR month NOT BETWEEN 1 AND 12) THEN 'bad_month'
                WHEN year IS NULL OR year NOT BETWEEN 2000 AND 2100 THEN 'bad_year' END AS reject_reason
    FROM report_requests
),
months AS (SELECT DISTINCT year, month FROM checked WHERE reject_reason IS NULL AND kind = 'month'),
mdays AS (
    SELECT year, month, CAST(extract(day FROM d) AS INTEGER) AS day, CAST(d AS DATE) AS date,
           CASE WHEN NOT (month = 2 AND extract(day FROM d) = 29)
                THEN make_date(year - 1, month, CAST(extract(day FROM d) AS INTEGER)) END AS prior_date
    FROM months, LATERAL (SELECT unnest(generate_series(make_date(year, month, 1),
                                   last_day(make_date(year, month, 1)), INTERVAL 1 DAY)) AS d)
),
devs AS (SELECT inverter_sn FROM daily_yield UNION SELECT inverter_sn FROM readings),
live AS (SELECT inverter_sn, energy_kwh FROM daily WHERE day = DATE '2026-12-31' AND energy_kwh IS NOT NULL)
SELECT v.inverter_sn, m.year, m.month, m.day,
       CAST(CASE WHEN m.date = DATE '2026-12-31' AND l.energy_kwh IS NOT NULL THEN l.energy_kwh ELSE s.energy_kwh END AS DOUBLE) AS kwh_this,
       CAST(q.energy_kwh AS DOUBLE) AS kwh_last_year
FROM devs v CROSS JOIN mdays m
LEFT JOIN daily_yield s ON s.inverter_sn = v.inverter_sn AND s.day = m.date
LEFT JOIN daily_yield q ON q.inverter_sn = v.inverter_sn AND q.day = m.prior_date
LEFT JOIN live l ON l.inverter_sn = v.inverter_sn

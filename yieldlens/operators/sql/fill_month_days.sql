-- Every calendar day of each valid requested month per stored inverter.
WITH checked AS (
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
devs AS (SELECT DISTINCT inverter_sn FROM daily_yield)
SELECT v.inverter_sn, m.year, m.month, m.day, m.date, s.energy_kwh
FROM devs v CROSS JOIN mdays m LEFT JOIN daily_yield s ON s.inverter_sn = v.inverter_sn AND s.day = m.date

-- Device-day energies tagged with every valid month and year span side holding the day, as of 2026-12-31.
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
),
daily AS (SELECT inverter_sn, day, max(yield_today_kwh) AS energy_kwh FROM deduped GROUP BY inverter_sn, day),
checked AS (
    SELECT kind, CASE WHEN kind = 'year' THEN coalesce(year, CAST(extract(year FROM as_of) AS INTEGER)) ELSE year END AS year,
           month,
           CASE WHEN kind IS NULL OR kind NOT IN ('month', 'year') THEN 'bad_kind'
                WHEN kind = 'month' AND (month IS NULL OR month NOT BETWEEN 1 AND 12) THEN 'bad_month'
                WHEN (CASE WHEN kind = 'year' THEN coalesce(year, CAST(extract(year FROM as_of) AS INTEGER)) ELSE year END) IS NULL
                  OR (CASE WHEN kind = 'year' THEN coalesce(year, CAST(extract(year FROM as_of) AS INTEGER)) ELSE year END) NOT BETWEEN 2000 AND 2100
                THEN 'bad_year' END AS reject_reason
    FROM report_requests
),
months AS (SELECT DISTINCT year, month FROM checked WHERE reject_reason IS NULL AND kind = 'month'),
years AS (SELECT DISTINCT year FROM checked WHERE reject_reason IS NULL AND kind = 'year'),
spans AS (
    SELECT 'month' AS period_kind, year, month, 'this' AS side, make_date(year, month, 1) AS s,
           CASE WHEN year = 2026 AND month = 12 THEN DATE '2027-01-01' ELSE CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS DATE) END AS e
    FROM months
    UNION ALL
    SELECT 'month', year, month, 'last_year', CAST(make_date(year, month, 1) - INTERVAL 12 MONTH AS DATE),
           CASE WHEN year = 2026 AND month = 12 THEN DATE '2026-01-01'
                ELSE CAST(make_date(year, month, 1) - INTERVAL 11 MONTH AS DATE) END
    FROM months
    UNION ALL
    SELECT 'year', year, CAST(NULL AS INTEGER), 'this', make_date(year, 1, 1),
           CASE WHEN year = 2026 THEN DATE '2027-01-01' ELSE make_date(year + 1, 1, 1) END FROM years
    UNION ALL
    SELECT 'year', year, CAST(NULL AS INTEGER), 'last_year', make_date(year - 1, 1, 1),
           CASE WHEN year = 2026 THEN DATE '2026-01-01' ELSE make_date(year, 1, 1) END FROM years
)
SELECT d.inverter_sn, d.day, p.period_kind, p.year, p.month, p.side, d.energy_kwh
FROM daily d JOIN spans p ON d.day >= p.s AND d.day < p.e

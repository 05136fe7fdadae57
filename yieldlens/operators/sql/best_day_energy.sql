-- Largest daily energy per inverter in each valid month's current span.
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
), valid AS (
    SELECT request_id, kind,
           CASE WHEN kind = 'year' THEN coalesce(year, CAST(extract(year FROM as_of) AS INTEGER)) ELSE year END AS year,
           month
    FROM report_requests
),
checked AS (
    SELECT *, CASE WHEN kind IS NULL OR kind NOT IN ('month', 'year') THEN 'bad_kind'
                   WHEN kind = 'month' AND (month IS NULL OR month NOT BETWEEN 1 AND 12) THEN 'bad_month'
                   WHEN year IS NULL OR year NOT BETWEEN 2000 AND 2100 THEN 'bad_year' END AS reject_reason
    FROM valid
),
months AS (SELECT DISTINCT year, month FROM checked WHERE reject_reason IS NULL AND kind = 'month'),
years AS (SELECT DISTINCT year FROM checked WHERE reject_reason IS NULL AND kind = 'year'), mspans AS (
    SELECT year, month, (year = 2026 AND month = 12) AS is_current,
           make_date(year, month, 1) AS this_start,
           CASE WHEN year = 2026 AND month = 12 THEN DATE '2027-01-01'
                ELSE CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS DATE) END AS this_end,
           CAST(make_date(year, month, 1) - INTERVAL 12 MONTH AS DATE) AS last_start,
           CASE WHEN year = 2026 AND month = 12 THEN CAST(DATE '2026-12-31' - INTERVAL 12 MONTH + INTERVAL 1 DAY AS DATE)
                ELSE CAST(make_date(year, month, 1) - INTERVAL 11 MONTH AS DATE) END AS last_end
    FROM months
),
devs AS (SELECT DISTINCT inverter_sn FROM daily)
SELECT v.inverter_sn, p.year, p.month, CAST(max(d.energy_kwh) AS DOUBLE) AS best_day_kwh
FROM devs v CROSS JOIN mspans p
LEFT JOIN daily d ON d.inverter_sn = v.inverter_sn AND d.day >= p.this_start AND d.day < p.this_end
GROUP BY v.inverter_sn, p.year, p.month

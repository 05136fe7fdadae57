-- Fleet totals per valid month period as of 2026-12-31.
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
checked AS (
    SELECT kind, year, month,
           CASE WHEN kind IS NULL OR kind NOT IN ('month', 'year') THEN 'bad_kind'
                WHEN kind = 'month' AND (month IS NULL OR month NOT BETWEEN 1 AND 12) THEN 'bad_month'
                WHEN year IS NULL OR year NOT BETWEEN 2000 AND 2100 THEN 'bad_year' END AS reject_reason
    FROM report_requests
),
months AS (SELECT DISTINCT year, month FROM checked WHERE reject_reason IS NULL AND kind = 'month'),
sp AS (
    SELECT year, month, (year = 2026 AND month = 12) AS is_current,
           make_date(year, month, 1) AS ts, CASE WHEN year = 2026 AND month = 12 THEN DATE '2027-01-01'
                ELSE CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS DATE) END AS te,
           CAST(make_date(year, month, 1) - INTERVAL 12 MONTH AS DATE) AS ls,
           CASE WHEN year = 2026 AND month = 12 THEN DATE '2026-01-01' ELSE CAST(make_date(year, month, 1) - INTERVAL 11 MONTH AS DATE) END AS le
    FROM months
),
agg AS (
    SELECT p.year, p.month, p.is_current,
           CAST(coalesce(sum(d.energy_kwh) FILTER (WHERE d.day >= p.ts AND d.day < p.te), 0) AS DOUBLE) AS this_v,
           CAST(coalesce(sum(d.energy_kwh) FILTER (WHERE d.day >= p.ls AND d.day < p.le), 0) AS DOUBLE) AS last_v,
           count(DISTINCT d.inverter_sn) FILTER (WHERE d.energy_kwh IS NOT NULL
               AND ((d.day >= p.ts AND d.day < p.te) OR (d.day >= p.ls AND d.day < p.le))) AS devices
    FROM sp p LEFT JOIN daily d ON (d.day >= p.ts AND d.day < p.te) OR (d.day >= p.ls AND d.day < p.le)
    GROUP BY p.year, p.month, p.is_current
),
x AS (SELECT *, (this_v - last_v) / last_v * 100 AS x FROM agg)
SELECT year, month, is_current AS is_current_month, this_v AS total_kwh, last_v AS total_last_year_kwh,
       CASE WHEN last_v > 0 THEN (
        CASE WHEN (x * 10) - floor(x * 10) = 0.5 AND (x * 2 - ((x * 10) - x * 8)) > 0 THEN floor(x * 10) + 1
             WHEN (x * 10) - floor(x * 10) = 0.5 AND (x * 2 - ((x * 10) - x * 8)) < 0 THEN floor(x * 10)
             ELSE round_even(x * 10, 0) END) / 10.0 + 0.0 END AS delta_pct, devices
FROM x

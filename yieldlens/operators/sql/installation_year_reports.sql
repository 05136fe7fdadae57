-- All inverters as one installation: each valid requested year as of 2026-12-31.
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
years AS (SELECT DISTINCT year FROM checked WHERE reject_reason IS NULL AND kind = 'year'), yspans AS (
    SELECT year, (year = 2026) AS is_current,
           make_date(year, 1, 1) AS this_start,
           CASE WHEN year = 2026 THEN DATE '2027-01-01' ELSE make_date(year + 1, 1, 1) END AS this_end,
           make_date(year - 1, 1, 1) AS last_start,
           CASE WHEN year = 2026 THEN CAST(DATE '2026-12-31' - INTERVAL 12 MONTH + INTERVAL 1 DAY AS DATE)
                ELSE make_date(year, 1, 1) END AS last_end
    FROM years
),
installation AS (SELECT day, max(energy_kwh) AS energy_kwh FROM daily GROUP BY day),
sums AS (
    SELECT p.year, p.is_current,
           CAST(coalesce(sum(CASE WHEN d.day >= p.this_start AND d.day < p.this_end THEN d.energy_kwh END), 0) AS DOUBLE) AS this_v,
           CAST(coalesce(sum(CASE WHEN d.day >= p.last_start AND d.day < p.last_end THEN d.energy_kwh END), 0) AS DOUBLE) AS last_v
    FROM yspans p LEFT JOIN installation d ON true GROUP BY p.year, p.is_current
),
x AS (SELECT *, (this_v - last_v) / last_v * 100 AS x FROM sums)
SELECT year, is_current AS is_current_year, this_v AS ytd_kwh, last_v AS ytd_last_year_kwh,
       CASE WHEN last_v > 0 THEN (
        CASE WHEN (x * 10) - floor(x * 10) = 0.5 AND (x * 2 - ((x * 10) - x * 8)) > 0 THEN floor(x * 10) + 1
             WHEN (x * 10) - floor(x * 10) = 0.5 AND (x * 2 - ((x * 10) - x * 8)) < 0 THEN floor(x * 10)
             ELSE round_even(x * 10, 0) END) / 10.0 + 0.0 END AS delta_pct
FROM x

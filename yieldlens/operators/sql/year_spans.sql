-- Comparison spans of each valid requested year as of 2026-12-31.
WITH valid AS (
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
)
SELECT * FROM yspans

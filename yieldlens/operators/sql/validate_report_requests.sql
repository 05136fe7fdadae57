-- Request validation: first failing check wins; a year request's NULL year resolves
-- to the year of its as_of.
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
years AS (SELECT DISTINCT year FROM checked WHERE reject_reason IS NULL AND kind = 'year')
SELECT request_id, kind, year, month, reject_reason IS NULL AS valid, reject_reason FROM checked

-- Every reading unchanged, with its local day and the first day of that month.
SELECT *, CAST(upload_time AS DATE) AS day, CAST(date_trunc('month', upload_time) AS DATE) AS month_start
FROM readings

-- Active registered inverters with no reading from 2026-12-25 through 2026-12-31.
WITH heard AS (
    SELECT inverter_sn, max(upload_time) AS last_upload_time,
           bool_or(CAST(upload_time AS DATE) >= DATE '2026-12-25') AS recent
    FROM readings WHERE CAST(upload_time AS DATE) <= DATE '2026-12-31' GROUP BY inverter_sn
)
SELECT d.inverter_sn, d.site_id, h.last_upload_time,
       CAST(DATE '2026-12-31' - CAST(h.last_upload_time AS DATE) AS INTEGER) AS days_silent
FROM devices d LEFT JOIN heard h USING (inverter_sn)
WHERE d.install_date <= DATE '2026-12-31' AND (d.decommissioned_on IS NULL OR d.decommissioned_on > DATE '2026-12-31')
  AND coalesce(h.recent, false) = false

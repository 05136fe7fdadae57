-- Reporting inverters missing from the registry, and registered ones never heard.
SELECT r.inverter_sn, 'unregistered' AS kind, count(*) AS readings, min(upload_time) AS first_upload_time,
       max(upload_time) AS last_upload_time
FROM readings r WHERE r.inverter_sn NOT IN (SELECT inverter_sn FROM devices) GROUP BY r.inverter_sn
UNION ALL
SELECT inverter_sn, 'never_reported', CAST(0 AS BIGINT), CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP)
FROM devices WHERE inverter_sn NOT IN (SELECT inverter_sn FROM readings)

-- Every device-day against the same calendar day a year earlier.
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
p AS (SELECT *, CASE WHEN NOT (month(day) = 2 AND day(day) = 29)
                     THEN make_date(year(day) - 1, month(day), day(day)) END AS prior_day FROM daily)
SELECT p.inverter_sn, p.day, p.energy_kwh, p.prior_day, q.energy_kwh AS prior_energy_kwh,
       CAST(p.energy_kwh - q.energy_kwh AS DECIMAL(11, 2)) AS diff_kwh
FROM p LEFT JOIN daily q ON q.inverter_sn = p.inverter_sn AND q.day = p.prior_day

-- Best day's energy per inverter and month and the earliest date reaching it.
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
r AS (SELECT inverter_sn, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, day, energy_kwh,
             row_number() OVER (PARTITION BY inverter_sn, year(day), month(day) ORDER BY energy_kwh DESC, day) AS pos
      FROM daily WHERE energy_kwh IS NOT NULL)
SELECT inverter_sn, year, month, day AS best_day, energy_kwh AS best_day_kwh FROM r WHERE pos = 1

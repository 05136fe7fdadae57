-- Monthly energy per inverter against the median yield per kW of all inverters on the same days.
WITH deduped AS (
    SELECT * FROM (
        SELECT r.*, CAST(upload_time AS DATE) AS day,
               row_number() OVER (PARTITION BY inverter_sn, sn, upload_time
                                  ORDER BY received_at, yield_today_kwh NULLS LAST,
                                           ac_power_w NULLS LAST) AS arrival
        FROM readings r) WHERE arrival = 1
),
daily AS (SELECT inverter_sn, day, max(yield_today_kwh) AS energy_kwh FROM deduped GROUP BY inverter_sn, day),
yields AS (
    SELECT inverter_sn, day, energy_kwh, CAST(capacity_kw AS DOUBLE) AS kw,
           CAST(energy_kwh AS DOUBLE) / CAST(capacity_kw AS DOUBLE) AS per_kw
    FROM daily JOIN devices USING (inverter_sn) WHERE capacity_kw > 0 AND energy_kwh IS NOT NULL
),
peers AS (SELECT day, median(per_kw) AS peer_yield FROM yields GROUP BY day),
months AS (
    SELECT inverter_sn, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS days,
           CAST(sum(energy_kwh) AS DOUBLE) AS energy_kwh, sum(peer_yield * kw) AS expected_kwh
    FROM yields JOIN peers USING (day) GROUP BY ALL
)
SELECT *, CASE WHEN expected_kwh > 0 THEN energy_kwh / expected_kwh END AS performance FROM months

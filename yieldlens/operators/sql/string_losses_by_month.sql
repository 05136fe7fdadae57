-- Each panel string's share of its inverter's DC power per month, against the same month a year earlier.
WITH deduped AS (
    SELECT * FROM readings QUALIFY row_number() OVER (
        PARTITION BY inverter_sn, sn, upload_time
        ORDER BY received_at, yield_today_kwh NULLS LAST, ac_power_w NULLS LAST,
                 utc_time NULLS LAST, yield_total_kwh NULLS LAST, feedin_power NULLS LAST,
                 feedin_power_m2 NULLS LAST, feedin_energy NULLS LAST, consume_energy NULLS LAST,
                 soc NULLS LAST, bat_power NULLS LAST, peps1 NULLS LAST, peps2 NULLS LAST, peps3
                 NULLS LAST, powerdc1 NULLS LAST, powerdc2 NULLS LAST, powerdc3 NULLS LAST, powerdc4
                 NULLS LAST, inverter_type NULLS LAST, inverter_status NULLS LAST, bat_status NULLS
                 LAST) = 1
),
strings AS (
    SELECT inverter_sn, count(powerdc1) > 0 AS h1, count(powerdc2) > 0 AS h2, count(powerdc3) > 0 AS h3, count(powerdc4) > 0 AS h4
    FROM deduped GROUP BY inverter_sn
),
months AS (
    SELECT inverter_sn, CAST(year(upload_time) AS INTEGER) AS year, CAST(month(upload_time) AS INTEGER) AS month, count(*) AS readings,
           [sum(powerdc1), sum(powerdc2), sum(powerdc3), sum(powerdc4)] AS power
    FROM deduped JOIN strings USING (inverter_sn)
    WHERE (powerdc1 IS NOT NULL OR NOT h1) AND (powerdc2 IS NOT NULL OR NOT h2)
      AND (powerdc3 IS NOT NULL OR NOT h3) AND (powerdc4 IS NOT NULL OR NOT h4)
    GROUP BY ALL
),
shares AS (
    SELECT inverter_sn, year, month, CAST(i AS INTEGER) AS string_no, readings,
           CASE WHEN list_sum(power) > 0 THEN power[i]::DOUBLE / list_sum(power)::DOUBLE END AS share
    FROM months, range(1, 5) r(i) WHERE power[i] IS NOT NULL
)
SELECT now.*, old.share AS share_last_year, CASE WHEN old.share > 0 THEN now.share / old.share END AS ratio
FROM shares now LEFT JOIN shares old ON old.inverter_sn = now.inverter_sn AND old.string_no = now.string_no
     AND old.month = now.month AND old.year = now.year - 1

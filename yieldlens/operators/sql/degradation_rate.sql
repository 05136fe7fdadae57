-- Median ratio of each inverter's performance to that of the same day a year earlier, with its range.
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
performance AS (
    SELECT inverter_sn, day, energy_kwh::DOUBLE / (peer_yield * kw) AS share
    FROM yields JOIN peers USING (day) WHERE peer_yield > 0
),
ratios AS (
    SELECT now.inverter_sn, list_sort(list(now.share / old.share)) AS r, count(*) AS n
    FROM performance now JOIN performance old ON now.inverter_sn = old.inverter_sn AND old.share > 0
         AND strftime(now.day, '%m-%d') = strftime(old.day, '%m-%d') AND year(now.day) = year(old.day) + 1
    GROUP BY now.inverter_sn
)
SELECT inverter_sn, n AS pairs, list_median(r) AS yearly_ratio,
       r[greatest(1, floor(n / 2 - sqrt(n)))::BIGINT] AS low, r[least(n, ceil(n / 2 + sqrt(n)) + 1)::BIGINT] AS high
FROM ratios

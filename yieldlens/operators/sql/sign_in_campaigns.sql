-- Clients whose 10-minute windows with failed sign-ins largely agree, directly or through others.
WITH RECURSIVE failed AS (
    SELECT DISTINCT attempt_id, client, ts, epoch_us(ts) // 600000000 AS burst
    FROM login_attempts WHERE NOT ok AND client <> 'unknown'
),
own AS (SELECT client, count(DISTINCT burst) AS bursts, count(*) AS failures, min(ts) AS f, max(ts) AS l FROM failed GROUP BY client),
windows AS (SELECT DISTINCT client, burst FROM failed),
met AS (
    SELECT a.client AS a, b.client AS b, count(*) AS shared
    FROM windows a JOIN windows b ON a.burst = b.burst AND a.client <> b.client GROUP BY ALL
),
links AS (
    SELECT a, b FROM met JOIN own x ON x.client = a JOIN own y ON y.client = b
    WHERE shared >= 3 AND 2 * shared >= x.bursts + y.bursts - shared
),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
named AS (SELECT a AS client, min(b) AS campaign FROM reached GROUP BY a),
groups AS (
    SELECT campaign, count(*) AS clients, min(f) AS first_ts, max(l) AS last_ts FROM named JOIN own USING (client) GROUP BY campaign
)
SELECT client, campaign, clients, bursts, failures, first_ts, last_ts FROM named JOIN own USING (client) JOIN groups USING (campaign)

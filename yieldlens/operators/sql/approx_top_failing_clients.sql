-- Clients with at least one percent of all failed attempts, with their exact counts.
WITH f AS (SELECT DISTINCT attempt_id, client FROM login_attempts WHERE NOT ok),
c AS (SELECT client, count(*) AS n FROM f GROUP BY client)
SELECT client, CAST(n AS DOUBLE) AS approx_failures FROM c WHERE n >= 0.01 * (SELECT count(*) FROM f)

-- Per attempt: the client's failures in the trailing 15 minutes and the limit-5 flag.
WITH a AS (SELECT DISTINCT attempt_id, client, ts, ok FROM login_attempts),
c AS (SELECT a.attempt_id, a.client, a.ts, a.ok,
             (SELECT count(*) FROM a b WHERE b.client = a.client AND NOT b.ok
                AND b.ts > a.ts - INTERVAL 900 SECOND AND b.ts <= a.ts) AS failures FROM a)
SELECT attempt_id, client, ts, ok, failures, failures >= 5 AS flagged FROM c

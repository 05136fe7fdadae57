-- Per client: how the limiter (15-minute window, limit 5) treated its attempts.
WITH RECURSIVE attempts AS (SELECT DISTINCT attempt_id, client, ts, ok FROM login_attempts),
ordered AS (
    SELECT attempt_id, client, ts, ok, epoch_us(ts) AS t,
           row_number() OVER (PARTITION BY client ORDER BY ts, attempt_id) AS pos
    FROM attempts
),
replay AS (
    SELECT client, pos, attempt_id, ts, ok, CAST(0 AS BIGINT) AS recent_failures,
           CASE WHEN ok THEN 'ok' ELSE 'failed' END AS decision,
           CASE WHEN ok THEN CAST([] AS BIGINT[]) ELSE [t] END AS recorded
    FROM ordered WHERE pos = 1
    UNION ALL
    SELECT n.client, n.pos, n.attempt_id, n.ts, n.ok,
           CAST(len(list_filter(r.recorded, lambda x: x > n.t - 900000000)) AS BIGINT),
           CASE WHEN len(list_filter(r.recorded, lambda x: x > n.t - 900000000)) >= 5 THEN 'blocked'
                WHEN n.ok THEN 'ok' ELSE 'failed' END,
           CASE WHEN len(list_filter(r.recorded, lambda x: x > n.t - 900000000)) >= 5
                THEN list_filter(r.recorded, lambda x: x > n.t - 900000000)
                WHEN n.ok THEN CAST([] AS BIGINT[])
                ELSE list_append(list_filter(r.recorded, lambda x: x > n.t - 900000000), n.t) END
    FROM replay r JOIN ordered n ON n.client = r.client AND n.pos = r.pos + 1
)
SELECT client, count(*) AS attempts, count(*) FILTER (WHERE decision = 'ok') AS ok,
       count(*) FILTER (WHERE decision = 'failed') AS failed,
       count(*) FILTER (WHERE decision = 'blocked') AS blocked,
       min(ts) FILTER (WHERE decision = 'blocked') AS first_blocked_at, max(ts) AS last_attempt_at
FROM replay GROUP BY client

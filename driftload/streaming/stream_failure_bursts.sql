WITH reports AS (
    SELECT DISTINCT split_part(task_key, '__', 1) AS flow, event_id, run_id, state, logged_at
    FROM task_events
    WHERE state IN ('failed', 'retry')
), gaps AS (
    SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY flow ORDER BY logged_at, event_id) AS gap
    FROM reports
), numbered AS (
    SELECT *, count(*) FILTER (gap >= INTERVAL 2 HOUR)
                  OVER (PARTITION BY flow ORDER BY logged_at, event_id) AS burst
    FROM gaps
)
SELECT flow, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS event_count,
       count(*) FILTER (state = 'failed') AS failures, count(DISTINCT run_id) AS run_count
FROM numbered
GROUP BY flow, burst

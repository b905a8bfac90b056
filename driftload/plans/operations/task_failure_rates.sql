WITH reports AS (
    SELECT DISTINCT *, split_part(task_key, '__', 1) AS flow, split_part(task_key, '__', 2) AS task
    FROM task_events
), daily AS (
    SELECT logged_at::DATE AS log_date, task, count(*) AS attempts,
           count(*) FILTER (state = 'retry') AS retries,
           count(*) FILTER (state = 'failed') AS failures
    FROM reports
    WHERE state IN ('success', 'retry', 'failed')
    GROUP BY ALL
)
SELECT *, (retries + failures) / attempts AS failure_rate,
       (SELECT sum(w.retries + w.failures) / sum(w.attempts) FROM daily w
        WHERE w.task = d.task AND w.log_date BETWEEN d.log_date - 6 AND d.log_date)
           AS week_failure_rate
FROM daily d

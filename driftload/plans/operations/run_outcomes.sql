WITH reports AS (
    SELECT DISTINCT *, split_part(task_key, '__', 1) AS flow, split_part(task_key, '__', 2) AS task
    FROM task_events
)
SELECT run_id, first(flow ORDER BY logged_at, event_id) AS flow,
       min(logged_at) AS started_at, max(logged_at) AS ended_at,
       CASE WHEN bool_or(task = 'archive_file' AND state = 'success') THEN 'Success'
            WHEN bool_or(state = 'failed') THEN 'Fail' ELSE 'Unfinished' END AS outcome,
       first(task ORDER BY logged_at, event_id) FILTER (state = 'failed') AS failed_task,
       count(*) FILTER (state = 'retry') AS retries,
       last(file_path ORDER BY logged_at, event_id) FILTER (file_path IS NOT NULL) AS file_path
FROM reports
GROUP BY run_id

SELECT run_id, task_key, try_number,
       min(logged_at) FILTER (state = 'running') AS started_at,
       max(logged_at) FILTER (state <> 'running') AS ended_at,
       last(state ORDER BY logged_at, event_id) FILTER (state <> 'running') AS end_state,
       epoch_us(ended_at) - epoch_us(started_at) AS duration_micros
FROM task_events
WHERE state IN ('running', 'success', 'retry', 'failed')
GROUP BY run_id, task_key, try_number

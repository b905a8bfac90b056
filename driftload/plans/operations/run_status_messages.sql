WITH reports AS (
    SELECT DISTINCT *, split_part(task_key, '__', 1) AS flow, split_part(task_key, '__', 2) AS task
    FROM task_events
)
SELECT event_id, run_id, flow,
       CASE WHEN regexp_full_match(run_ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                           || '(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)')
            THEN strftime(try_strptime(run_ts[:19], '%Y-%m-%dT%H:%M:%S'), '%m-%d-%Y %H:%M:%S')
       END AS run_time,
       if(state = 'failed', 'Fail', 'Success') AS status,
       if(state = 'failed', 'Task ' || task || ' failed.', 'Pipeline processed with success')
           AS message,
       if(state = 'failed', split_part(file_path, '/', -1), NULL) AS file_name
FROM reports
WHERE state = 'failed' OR (state = 'success' AND task = 'archive_file')

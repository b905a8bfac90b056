WITH reports AS (
    SELECT DISTINCT *, split_part(task_key, '__', 1) AS flow, split_part(task_key, '__', 2) AS task
    FROM task_events
), files AS (
    SELECT file_path, coalesce(list(task) FILTER (state = 'success'), []) AS done,
           count(DISTINCT run_id) AS run_count, count(*) FILTER (state = 'failed') AS failures,
           last(state ORDER BY logged_at, event_id) AS last_state, max(logged_at) AS last_logged_at
    FROM reports
    WHERE file_path IS NOT NULL
    GROUP BY file_path
)
SELECT file_path,
       CASE WHEN 'record_schema' NOT IN done THEN 'record_schema'
            WHEN 'load_file' NOT IN done THEN 'load_file' ELSE 'archive_file' END AS resume_at,
       'record_schema' IN done AND 'load_file' NOT IN done AS schema_without_data,
       run_count, failures, last_state, last_logged_at
FROM files
WHERE 'archive_file' NOT IN done

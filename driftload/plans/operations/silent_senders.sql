WITH days AS (
    SELECT regexp_extract(path, '(?s)^(.*)/', 1) AS folder, modified_at::DATE AS day,
           count(*) AS files
    FROM landing_files
    WHERE ends_with(path, '_employees_details.json')
    GROUP BY ALL
), pauses AS (
    SELECT *, day - lag(day) OVER (PARTITION BY folder ORDER BY day) AS pause FROM days
)
SELECT folder, sum(files)::BIGINT AS file_count, max(day) AS last_day,
       avg(pause) AS mean_pause_days, max(pause) AS longest_pause_days,
       ((SELECT max(day) FROM days) - max(day))::INTEGER AS days_silent,
       coalesce((SELECT max(day) FROM days) - max(day) > max(pause), false) AS overdue
FROM pauses
GROUP BY folder

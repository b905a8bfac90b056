WITH periods AS (
    SELECT id AS history_id, version, load_timestamp AS valid_from,
           lead(load_timestamp) OVER (ORDER BY load_timestamp, id) AS valid_to
    FROM schema_history
)
SELECT periods.*, count(e.file_name) AS row_count, count(DISTINCT e.id) AS id_count,
       count(DISTINCT e.file_name) AS file_count
FROM periods
LEFT JOIN employees e
       ON e.load_timestamp >= valid_from AND e.load_timestamp < coalesce(valid_to, 'infinity')
GROUP BY ALL

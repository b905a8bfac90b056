WITH loaded AS (
    SELECT file_name, count(*) AS n FROM employees GROUP BY ALL
), archived AS (
    SELECT split_part(path, '/', -1) AS file_name, count(*) AS n, bool_or(size_bytes > 0) AS intact
    FROM archived_files
    GROUP BY ALL
)
SELECT file_name, coalesce(loaded.n, 0) AS stored_rows, coalesce(archived.n, 0) AS archived_copies,
       CASE WHEN stored_rows = 0 THEN 'superseded' WHEN archived_copies = 0 THEN 'not_archived'
            WHEN NOT intact THEN 'damaged' ELSE 'traceable' END AS status
FROM loaded FULL JOIN archived USING (file_name)

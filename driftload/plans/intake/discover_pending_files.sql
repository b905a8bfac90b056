WITH pending AS (
    SELECT path, split_part(path, '/', -1) AS file_name,
           try_strptime(regexp_extract(file_name, '^([0-9]{8})_', 1), '%Y%m%d')::DATE AS file_date
    FROM landing_files
    WHERE ends_with(path, '_employees_details.json')
)
SELECT *,
       row_number() OVER (ORDER BY file_date NULLS LAST, file_name, path) AS queue_position,
       file_name IN (SELECT split_part(path, '/', -1) FROM archived_files) AS seen_before
FROM pending

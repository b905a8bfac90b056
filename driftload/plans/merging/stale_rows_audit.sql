WITH versions AS (
    SELECT id, arrived_at, file_name,
           try_strptime(regexp_extract(file_name, '^([0-9]{8})_', 1), '%Y%m%d')::DATE AS file_date,
           bool_or(coalesce(len(salaryvalues), 0) > 0) AS has_rows
    FROM employee_records
    WHERE id IS NOT NULL
    GROUP BY ALL
), loaded AS (
    SELECT DISTINCT ON (id) * FROM versions WHERE has_rows ORDER BY arrived_at DESC, file_name DESC
), newest AS (
    SELECT DISTINCT ON (id) * FROM versions
    ORDER BY file_date DESC NULLS LAST, arrived_at DESC, file_name DESC
)
SELECT id,
       CASE WHEN loaded.file_name IS NULL THEN 'never_loaded'
            WHEN NOT newest.has_rows THEN 'no_salary' ELSE 'late_file' END AS reason,
       loaded.file_name AS loaded_file, newest.file_name AS newest_file
FROM newest LEFT JOIN loaded USING (id)
WHERE loaded.file_name IS DISTINCT FROM newest.file_name OR loaded.arrived_at <> newest.arrived_at

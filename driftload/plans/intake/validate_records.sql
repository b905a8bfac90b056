WITH judged AS (
    SELECT record_id, file_name, id,
           id IS NULL OR trim(id, ' ') = '' AS missing_id,
           trim(id, ' ') <> '' AND (id LIKE ' %' OR id LIKE '% ') AS padded_id,
           id IS NOT NULL AND row_number() OVER (
               PARTITION BY id, file_name, arrived_at ORDER BY record_id) > 1 AS repeated_id,
           coalesce(len(salaryvalues), 0) = 0 AS no_salary,
           len(list_filter(salaryvalues, lambda s:
               s.type IS NULL OR s.currency IS NULL OR s.value IS NULL)) > 0 AS incomplete_salary,
           try_strptime(regexp_extract(file_name, '^([0-9]{8})_', 1), '%Y%m%d')::DATE IS NULL
               AS bad_file_date
    FROM employee_records
)
SELECT record_id, rule, file_name, id
FROM judged UNPIVOT (broken FOR rule IN (
    missing_id, padded_id, repeated_id, no_salary, incomplete_salary, bad_file_date))
WHERE broken

WITH dated AS (
    SELECT id, arrived_at::DATE AS arrival_date, coalesce(len(salaryvalues), 0) AS lines,
           try_strptime(regexp_extract(file_name, '^([0-9]{8})_', 1), '%Y%m%d')::DATE AS file_date
    FROM employee_records
)
SELECT arrival_date, count(*) AS record_count, sum(lines)::BIGINT AS flat_rows,
       count(*) FILTER (lines = 0) AS without_salary, count(*) FILTER (id IS NULL) AS without_id,
       count(*) FILTER (arrival_date - file_date > 1) AS late_records,
       count(*) FILTER (file_date IS NULL) AS undated_records
FROM dated
GROUP BY ALL

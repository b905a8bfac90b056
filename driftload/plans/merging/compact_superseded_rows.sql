WITH versions AS (
    SELECT id, arrived_at, file_name, sum(len(salaryvalues)) AS lines
    FROM employee_records
    WHERE len(salaryvalues) > 0
    GROUP BY ALL
), judged AS (
    SELECT *, id IS NOT NULL AND lead(arrived_at) OVER (
                  PARTITION BY id ORDER BY arrived_at, file_name) < '2025-06-01' AS removed
    FROM versions
)
SELECT arrived_at::DATE AS arrival_date, sum(lines)::BIGINT AS rows_before,
       sum(if(removed, lines, 0))::BIGINT AS rows_removed, rows_before - rows_removed AS rows_after
FROM judged
GROUP BY 1

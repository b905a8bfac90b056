WITH deliveries AS (
    SELECT file_name, arrived_at, count(*) AS record_count,
           coalesce(sum(len(salaryvalues)), 0) AS rows_added,
           coalesce(sum(len(salaryvalues)) FILTER (id IS NULL), 0) AS unkeyed_rows
    FROM employee_records
    GROUP BY ALL
), unkeyed AS (
    SELECT file_name, arrived_at,
           coalesce(lag(unkeyed_rows) OVER (ORDER BY arrived_at, file_name),
                    (SELECT count(*) FROM employees WHERE id IS NULL)) AS deleted
    FROM deliveries
    WHERE rows_added > 0
), versions AS (
    SELECT id, file_name, arrived_at, sum(len(salaryvalues)) AS lines
    FROM employee_records
    WHERE id IS NOT NULL AND len(salaryvalues) > 0
    GROUP BY ALL
), replacing AS (
    SELECT file_name, arrived_at,
           coalesce(lag(lines) OVER (PARTITION BY id ORDER BY arrived_at, file_name), held) AS held
    FROM versions LEFT JOIN (SELECT id, count(*) AS held FROM employees GROUP BY id) USING (id)
), keyed AS (
    SELECT file_name, arrived_at, sum(held) AS deleted,
           count(*) - count(held) AS ids_new, count(held) AS ids_replaced
    FROM replacing
    GROUP BY ALL
), counts AS (
    SELECT file_name, arrived_at, record_count, rows_added::BIGINT AS rows_added,
           (coalesce(keyed.deleted, 0) + coalesce(unkeyed.deleted, 0))::BIGINT AS rows_deleted,
           coalesce(ids_new, 0) AS ids_new, coalesce(ids_replaced, 0) AS ids_replaced
    FROM deliveries
    LEFT JOIN keyed USING (file_name, arrived_at)
    LEFT JOIN unkeyed USING (file_name, arrived_at)
)
SELECT *, ((SELECT count(*) FROM employees)
           + sum(rows_added - rows_deleted) OVER (ORDER BY arrived_at, file_name))::BIGINT
              AS table_rows
FROM counts

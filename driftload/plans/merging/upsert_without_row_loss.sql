WITH flat AS (
    SELECT *, attributes.position AS position, line.*
    FROM (SELECT *, unnest(if(len(salaryvalues) > 0, salaryvalues, [NULL])) AS line
          FROM employee_records)
)
SELECT id, name, position, isdeleted, type, currency, value, file_name
FROM flat
QUALIFY id IS NULL OR rank() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_name DESC) = 1
UNION ALL
SELECT id, name, position, isdeleted, type, currency, value, file_name
FROM employees ANTI JOIN flat USING (id)

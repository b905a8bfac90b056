WITH deciding AS (
    SELECT * FROM employee_records
    WHERE id IS NOT NULL AND (len(salaryvalues) > 0 OR isdeleted)
    QUALIFY rank() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_name DESC) = 1
), staying AS (
    SELECT *, attributes.position AS position, unnest(salaryvalues, recursive := true)
    FROM deciding ANTI JOIN (FROM deciding WHERE isdeleted) USING (id)
)
SELECT id, name, position, isdeleted, type, currency, value, file_name
FROM staying
UNION ALL
SELECT id, name, position, isdeleted, type, currency, value, file_name
FROM employees
ANTI JOIN deciding USING (id)
ANTI JOIN (FROM employees WHERE isdeleted) USING (id)
WHERE id IS NOT NULL

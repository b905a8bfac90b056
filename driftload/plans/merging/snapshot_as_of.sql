WITH flat AS (
    SELECT * EXCLUDE (attributes, address, line), attributes.*, address.*, line.*
    FROM (SELECT * EXCLUDE (salaryvalues), unnest(salaryvalues) AS line,
                 generate_subscripts(salaryvalues, 1) AS element_no
          FROM employee_records)
), won AS (
    SELECT * FROM flat WHERE arrived_at <= TIMESTAMP '2025-04-01'
    QUALIFY rank() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_name DESC) = 1
        AND (id IS NOT NULL OR rank() OVER (ORDER BY arrived_at DESC, file_name DESC) = 1)
)
SELECT id, name, position, isdeleted, type, currency, value, file_name, arrived_at AS since
FROM won
UNION ALL
SELECT id, name, position, isdeleted, type, currency, value, file_name, load_timestamp
FROM employees e
WHERE NOT EXISTS (FROM won) OR (e.id IS NOT NULL AND NOT EXISTS (FROM won WHERE won.id = e.id))

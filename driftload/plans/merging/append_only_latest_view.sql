WITH flat AS (
    SELECT * EXCLUDE (attributes, address, line), attributes.*, address.*, line.*
    FROM (SELECT * EXCLUDE (salaryvalues), unnest(salaryvalues) AS line,
                 generate_subscripts(salaryvalues, 1) AS element_no
          FROM employee_records)
)
SELECT record_id, element_no, id, name, position, type, currency, value, file_name, arrived_at,
       dense_rank() OVER (PARTITION BY id ORDER BY arrived_at, file_name) AS version_count
FROM flat
WHERE id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_name DESC) = 1

WITH flat AS (
    SELECT * EXCLUDE (attributes, address, line), attributes.*, address.*, line.*
    FROM (SELECT * EXCLUDE (salaryvalues), unnest(salaryvalues) AS line,
                 generate_subscripts(salaryvalues, 1) AS element_no
          FROM employee_records)
), signed AS (
    SELECT id, name, position, type, currency, value, 1 AS sign
    FROM flat
    WHERE id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_name DESC) = 1
    UNION ALL
    SELECT id, name, position, type, currency, value, -1
    FROM employees SEMI JOIN flat USING (id)
)
SELECT id, name, position, type, currency, value,
       if(sum(sign) > 0, 'insert', 'delete') AS change, abs(sum(sign))::BIGINT AS copies
FROM signed
GROUP BY ALL
HAVING sum(sign) <> 0

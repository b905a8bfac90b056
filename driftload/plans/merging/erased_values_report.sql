WITH delivered AS (
    SELECT id, name, isdeleted, email, phone, attributes.*, address.*, line.*
    FROM (SELECT *, unnest(salaryvalues) AS line FROM employee_records)
    QUALIFY rank() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_name DESC) = 1
), sides AS (
    SELECT * EXCLUDE (file_name, load_timestamp), 'old' AS side
    FROM employees SEMI JOIN delivered USING (id)
    UNION ALL BY NAME
    SELECT *, 'new' AS side FROM delivered SEMI JOIN employees USING (id)
), filled AS (
    SELECT id, column_name, bool_or(side = 'old') AS had, bool_or(side = 'new') AS has
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sides)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (id, side))))
    GROUP BY id, column_name
)
SELECT column_name,
       (SELECT count(DISTINCT id) FROM sides) AS ids_replaced,
       count(*) FILTER (had AND NOT has) AS ids_erased,
       count(*) FILTER (has AND NOT had) AS ids_gained
FROM (DESCRIBE SELECT * EXCLUDE (id, file_name, load_timestamp) FROM employees)
LEFT JOIN filled USING (column_name)
GROUP BY column_name

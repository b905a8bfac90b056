WITH flat AS (
    SELECT * EXCLUDE (attributes, address, line), attributes.*, address.*, line.*
    FROM (SELECT * EXCLUDE (salaryvalues), unnest(salaryvalues) AS line,
                 generate_subscripts(salaryvalues, 1) AS element_no
          FROM employee_records)
), candidates AS (
    SELECT *, arrived_at AS since, true AS delivered FROM flat
    UNION ALL BY NAME
    SELECT *, load_timestamp AS since, false AS delivered FROM employees
)
SELECT id, name, position, isdeleted, type, currency, value, file_name,
       try_strptime(regexp_extract(file_name, '^([0-9]{8})_', 1), '%Y%m%d')::DATE AS file_date
FROM candidates
WHERE id IS NOT NULL
QUALIFY rank() OVER (
    PARTITION BY id
    ORDER BY file_date DESC NULLS LAST, since DESC, file_name DESC, delivered DESC) = 1

WITH lines AS (
    SELECT *, generate_subscripts(salaryvalues, 1) AS element_no, 'filled' AS salary_state,
           unnest(salaryvalues) AS line
    FROM employee_records
    UNION ALL
    SELECT *, 0, if(salaryvalues IS NULL, 'null', 'empty'), NULL
    FROM employee_records
    WHERE coalesce(len(salaryvalues), 0) = 0
)
SELECT record_id, element_no, salary_state, id, name, isdeleted, email, phone,
       attributes.*, address.*, line.*, file_name
FROM lines

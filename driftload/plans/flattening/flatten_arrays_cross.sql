WITH paid AS (
    SELECT *, unnest(salaryvalues) AS line, generate_subscripts(salaryvalues, 1) AS salary_no
    FROM profile_records
), absent AS (
    SELECT *, unnest(leaves) AS leave, generate_subscripts(leaves, 1) AS leave_no FROM paid
)
SELECT profile_id, salary_no, leave_no, id, name, line.*, leave.*
FROM absent

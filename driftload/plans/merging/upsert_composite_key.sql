SELECT id, type, name, currency, value, file_name, load_timestamp
FROM staged_employees
UNION ALL
SELECT id, type, name, currency, value::DOUBLE, file_name, load_timestamp
FROM employees ANTI JOIN staged_employees USING (id, type)

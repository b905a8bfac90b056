WITH pays AS (
    SELECT *, list_filter(salaryvalues, lambda s: s.type = 'Base')[1] AS pay FROM employee_records
)
SELECT record_id, id,
       lag(pay.value) OVER person AS old_pay, lag(pay.currency) OVER person AS old_currency,
       pay.value AS new_pay, pay.currency AS new_currency, file_name
FROM pays
WHERE id IS NOT NULL AND pay.value IS NOT NULL
WINDOW person AS (PARTITION BY id ORDER BY record_id)
QUALIFY old_pay IS NOT NULL AND (old_pay <> new_pay OR old_currency IS DISTINCT FROM new_currency)

WITH flat AS (
    SELECT * EXCLUDE (attributes, address, line), attributes.*, address.*, line.*
    FROM (SELECT * EXCLUDE (salaryvalues), unnest(salaryvalues) AS line,
                 generate_subscripts(salaryvalues, 1) AS element_no
          FROM employee_records)
)
SELECT record_id, element_no,
       id, name, isdeleted, email, phone, joinedon, performancescore, position, satisfactionscoe,
       satisfactionscore, teamsize, city, state, street, zip, currency, type, value, file_name,
       try_strptime(regexp_extract(file_name, '^([0-9]{8})_', 1), '%Y%m%d')::DATE AS file_date,
       TIMESTAMP '2025-07-01' AS load_timestamp
FROM flat

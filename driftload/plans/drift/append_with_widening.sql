SELECT city, currency, department, email, file_name, id, isdeleted, joinedon, load_timestamp, name,
       performancescore, phone, position, remote, satisfactionscoe, satisfactionscore, state,
       street, teamsize, type, value, zip
FROM (
    SELECT * REPLACE (isdeleted::VARCHAR AS isdeleted, teamsize::VARCHAR AS teamsize,
                      value::DOUBLE AS value)
    FROM employees
    UNION ALL BY NAME
    SELECT * REPLACE (isdeleted::VARCHAR AS isdeleted, zip::VARCHAR AS zip,
                      satisfactionscore::DOUBLE AS satisfactionscore)
    FROM staged_employees
)

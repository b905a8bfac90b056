WITH flat AS (
    SELECT * EXCLUDE (attributes, address, line), attributes.*, address.*, line.*
    FROM (SELECT * EXCLUDE (salaryvalues), unnest(salaryvalues) AS line,
                 generate_subscripts(salaryvalues, 1) AS element_no
          FROM employee_records)
), won AS (
    SELECT * FROM flat
    QUALIFY rank() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_name DESC) = 1
        AND (id IS NOT NULL OR rank() OVER (ORDER BY arrived_at DESC, file_name DESC) = 1)
)
SELECT city, currency, email, file_name, id, isdeleted, joinedon, load_timestamp, name,
       performancescore, phone, position, satisfactionscoe, satisfactionscore, state, street,
       teamsize, type, value, zip
FROM (SELECT *, if(arrived_at < '2025-04-01', TIMESTAMP '2025-04-01', TIMESTAMP '2025-07-01')
                    AS load_timestamp
      FROM won)

WITH patches AS (
    SELECT id, any_value(COLUMNS(* EXCLUDE (id, arrived_at, file_name, record_id))
                         ORDER BY arrived_at DESC, file_name DESC, record_id DESC)
    FROM (SELECT id, arrived_at, file_name, record_id, name, email, phone, attributes.*, address.*
          FROM employee_records)
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT id,
       coalesce(p.name, e.name) AS name,
       coalesce(p.email, e.email) AS email,
       coalesce(p.phone, e.phone) AS phone,
       coalesce(p.position, e.position) AS position,
       coalesce(p.satisfactionscore, e.satisfactionscore) AS satisfactionscore,
       coalesce(p.teamsize, e.teamsize) AS teamsize,
       coalesce(p.city, e.city) AS city,
       type, currency, value
FROM employees e FULL JOIN patches p USING (id)

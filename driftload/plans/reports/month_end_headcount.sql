WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(arrived_at)), max(arrived_at),
                                  INTERVAL 1 MONTH))::DATE AS month
    FROM employee_records
), standing AS (
    SELECT DISTINCT ON (month, id) month, coalesce(attributes.position, '') AS position, isdeleted
    FROM months JOIN employee_records ON arrived_at < month + INTERVAL 1 MONTH
    WHERE id IS NOT NULL
    ORDER BY arrived_at DESC, file_name DESC, record_id DESC
)
SELECT month, position, count(*) FILTER (isdeleted IS NOT TRUE) AS headcount,
       count(*) FILTER (isdeleted) AS departed
FROM standing
GROUP BY ALL

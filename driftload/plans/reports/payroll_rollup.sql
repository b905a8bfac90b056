WITH paid AS (
    SELECT upper(currency) AS currency, state, position, id, value
    FROM employees
    WHERE currency IS NOT NULL AND value IS NOT NULL AND isdeleted IS NOT TRUE
), levels AS (
    SELECT 'position' AS level, * FROM paid
    UNION ALL SELECT 'state', * REPLACE (NULL AS position) FROM paid
    UNION ALL SELECT 'currency', * REPLACE (NULL AS state, NULL AS position) FROM paid
)
SELECT level, currency, state, position,
       sum(value)::BIGINT AS total, count(*) AS pay_lines, count(DISTINCT id) AS headcount
FROM levels
GROUP BY ALL

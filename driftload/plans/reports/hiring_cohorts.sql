WITH people AS (
    SELECT DISTINCT id, joinedon, isdeleted, coalesce(satisfactionscore, satisfactionscoe) AS score
    FROM employees
    WHERE id IS NOT NULL
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(joinedon, '\d{4}-\d\d-\d\d')
                THEN try_cast(joinedon AS TIMESTAMP)
                WHEN regexp_full_match(joinedon, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                                 || '(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                THEN make_timestamp(epoch_us(try_cast(joinedon AS TIMESTAMPTZ)))
           END AS joined_at
    FROM people
)
SELECT coalesce(strftime(joined_at, '%Y-%m'), 'unknown') AS cohort,
       count(DISTINCT id) AS headcount, count(DISTINCT id) FILTER (isdeleted) AS departed,
       avg(score) FILTER (isfinite(score)) AS mean_score
FROM timed
GROUP BY ALL

SELECT id, upper(currency) AS currency,
       sum(if(lower(type) = 'base', value, 0))::BIGINT AS base,
       sum(if(lower(type) = 'bonus', value, 0))::BIGINT AS bonus,
       sum(if(lower(type) = 'benefits', value, 0))::BIGINT AS benefits,
       sum(if(lower(type) IN ('base', 'bonus', 'benefits'), 0, value))::BIGINT AS other,
       sum(value)::BIGINT AS total, count(*) AS pay_lines
FROM employees
WHERE id IS NOT NULL AND currency IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2

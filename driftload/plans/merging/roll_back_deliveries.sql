WITH marked AS (
    SELECT *, bool_or(attributes.satisfactionscoe IS NOT NULL)
                  OVER (PARTITION BY arrived_at, file_name) AS withdrawn
    FROM employee_records
), versions AS (
    SELECT id, arrived_at, file_name, withdrawn, sum(len(salaryvalues)) AS lines
    FROM marked
    WHERE id IS NOT NULL AND len(salaryvalues) > 0
    GROUP BY ALL
), latest AS (
    SELECT DISTINCT ON (id) * FROM versions ORDER BY arrived_at DESC, file_name DESC
), sound AS (
    SELECT DISTINCT ON (id) * FROM versions WHERE NOT withdrawn
    ORDER BY arrived_at DESC, file_name DESC
), in_table AS (
    SELECT id, max(file_name) AS file_name, count(*) AS lines FROM employees GROUP BY id
)
SELECT id, latest.file_name AS withdrawn_file,
       CASE WHEN sound.lines IS NOT NULL THEN 'from_delivery'
            WHEN in_table.lines IS NOT NULL THEN 'from_table' ELSE 'removed' END AS action,
       coalesce(sound.file_name, in_table.file_name) AS restored_file,
       coalesce(sound.lines, in_table.lines, 0)::BIGINT AS restored_rows
FROM latest LEFT JOIN sound USING (id) LEFT JOIN in_table USING (id)
WHERE latest.withdrawn

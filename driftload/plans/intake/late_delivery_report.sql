WITH dated AS (
    SELECT id, file_name, arrived_at,
           try_strptime(regexp_extract(file_name, '^([0-9]{8})_', 1), '%Y%m%d')::DATE AS file_date,
           count(*) AS records
    FROM employee_records
    GROUP BY ALL
), compared AS (
    SELECT *, max(file_date) OVER (PARTITION BY id ORDER BY arrived_at, file_name
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM dated
)
SELECT file_name, arrived_at, file_date, arrived_at::DATE - file_date AS days_late,
       sum(records)::BIGINT AS record_count, count(id) AS id_count,
       count(id) FILTER (newest > file_date) AS outdated_ids
FROM compared
GROUP BY ALL

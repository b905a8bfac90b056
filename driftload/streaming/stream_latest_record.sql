SELECT id, record_id, name, attributes.position AS position, isdeleted, file_name,
       try_strptime(regexp_extract(file_name, '^([0-9]{8})_', 1), '%Y%m%d')::DATE AS file_date,
       count(*) OVER (PARTITION BY id) AS records_seen
FROM employee_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY file_date DESC NULLS LAST, arrived_at DESC, record_id DESC) = 1

WITH sightings AS (
    SELECT DISTINCT ON (id, arrived_at)
           id, arrived_at,
           {'name': name, 'position': attributes.position, 'isdeleted': isdeleted,
            'base_pay': list_filter(salaryvalues, lambda s: s.type = 'Base')[1].value} AS facts
    FROM employee_records
    WHERE id IS NOT NULL
    ORDER BY file_name DESC, record_id DESC
), changes AS (
    SELECT * FROM sightings
    QUALIFY facts IS DISTINCT FROM lag(facts) OVER (PARTITION BY id ORDER BY arrived_at)
)
SELECT id, row_number() OVER person AS version_no, facts.*,
       arrived_at AS valid_from, lead(arrived_at) OVER person AS valid_to
FROM changes
WINDOW person AS (PARTITION BY id ORDER BY arrived_at)

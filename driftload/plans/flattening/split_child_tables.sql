SELECT 'salaryvalues' AS child, profile_id, generate_subscripts(salaryvalues, 1) AS element_no, id,
       unnest(salaryvalues).type AS label, unnest(salaryvalues).value AS amount,
       unnest(salaryvalues).currency AS currency
FROM profile_records
UNION ALL
SELECT 'leaves', profile_id, generate_subscripts(leaves, 1), id,
       unnest(leaves).reason, unnest(leaves).days, NULL
FROM profile_records
UNION ALL
SELECT 'skills', profile_id, generate_subscripts(skills, 1), id, unnest(skills), NULL, NULL
FROM profile_records
UNION ALL
SELECT 'shifts', profile_id, generate_subscripts(workplace.shifts, 1), id,
       NULL, unnest(workplace.shifts), NULL
FROM profile_records

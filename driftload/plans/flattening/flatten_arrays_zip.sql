WITH places AS (
    SELECT *, unnest(generate_series(1, greatest(len(salaryvalues), len(leaves), len(skills)))) AS n
    FROM profile_records
)
SELECT profile_id, n AS element_no, id, name,
       salaryvalues[n].currency AS currency, salaryvalues[n].type AS type,
       salaryvalues[n].value AS value, leaves[n].days AS days, leaves[n].reason AS reason,
       skills[n] AS skill
FROM places

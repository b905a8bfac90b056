WITH skilled AS (
    SELECT *, unnest(if(len(skills) > 0, skills, [NULL])) AS skill FROM profile_records
)
SELECT profile_id, id, name, skill AS skills, workplace.name AS workplace_name,
       workplace.desk.level AS level, workplace.desk.seat AS seat,
       unnest(if(len(workplace.shifts) > 0, workplace.shifts, [NULL])) AS shifts
FROM skilled

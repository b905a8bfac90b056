WITH converted AS (
    SELECT *,
           if(value = floor(value), try_cast(value AS BIGINT), NULL) AS new_value,
           if(regexp_full_match(teamsize, ' *[+-]?[0-9]+ *'),
              try_cast(teamsize AS BIGINT), NULL) AS new_teamsize,
           CASE isdeleted WHEN 0 THEN false WHEN 1 THEN true END AS new_isdeleted
    FROM staged_employees
)
SELECT id, type, new_value AS value, new_teamsize AS teamsize, new_isdeleted AS isdeleted,
       satisfactionscore::DOUBLE AS satisfactionscore, zip::VARCHAR AS zip,
       concat_ws(',', if(c.isdeleted IS NOT NULL AND new_isdeleted IS NULL, 'isdeleted', NULL),
                      if(c.teamsize IS NOT NULL AND new_teamsize IS NULL, 'teamsize', NULL),
                      if(c.value IS NOT NULL AND new_value IS NULL, 'value', NULL)) AS bad_columns
FROM converted c

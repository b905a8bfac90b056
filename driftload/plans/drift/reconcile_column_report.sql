WITH names(column_type, type) AS (
    VALUES ('VARCHAR', 'string'), ('BIGINT', 'bigint'), ('DOUBLE', 'double'),
           ('BOOLEAN', 'boolean'), ('TIMESTAMP', 'timestamp')
), stored AS (
    SELECT column_name, type, filled
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM employees)
          ON COLUMNS(*) INTO NAME column_name VALUE filled)
    JOIN (DESCRIBE employees) USING (column_name)
    JOIN names USING (column_type)
), staged AS (
    SELECT column_name, type, filled
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM staged_employees)
          ON COLUMNS(*) INTO NAME column_name VALUE filled)
    JOIN (DESCRIBE staged_employees) USING (column_name)
    JOIN names USING (column_type)
)
SELECT column_name,
       CASE WHEN f.type IS NULL THEN 'only_in_table' WHEN t.type IS NULL THEN 'only_in_file'
            WHEN t.type <> f.type THEN 'type_changed' ELSE 'both' END AS outcome,
       t.type AS table_type, f.type AS file_type,
       CASE WHEN outcome <> 'type_changed' THEN coalesce(t.type, f.type)
            WHEN list_sort([t.type, f.type]) = ['bigint', 'double'] THEN 'double'
            ELSE 'string' END AS merged_type,
       t.filled AS table_values, f.filled AS file_values
FROM stored t FULL JOIN staged f USING (column_name)

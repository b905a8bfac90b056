SELECT file_name, arrived_at, id, count(*) AS record_count,
       concat_ws(',',
           if(count(DISTINCT [address]) > 1, 'address', NULL),
           if(count(DISTINCT [attributes]) > 1, 'attributes', NULL),
           if(count(DISTINCT [email]) > 1, 'email', NULL),
           if(count(DISTINCT [isdeleted]) > 1, 'isdeleted', NULL),
           if(count(DISTINCT [name]) > 1, 'name', NULL),
           if(count(DISTINCT [phone]) > 1, 'phone', NULL),
           if(count(DISTINCT [salaryvalues]) > 1, 'salaryvalues', NULL)) AS differing_fields
FROM employee_records
WHERE id IS NOT NULL
GROUP BY file_name, arrived_at, id
HAVING differing_fields <> ''

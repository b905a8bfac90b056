SELECT path,
       first_value(path) OVER copies AS first_path,
       first_value(modified_at) OVER copies AS first_modified_at,
       row_number() OVER copies AS copy_no,
       sha256(content) AS content_sha256
FROM landing_files
WHERE ends_with(path, '_employees_details.json')
WINDOW copies AS (PARTITION BY content ORDER BY modified_at, path)
QUALIFY copy_no > 1

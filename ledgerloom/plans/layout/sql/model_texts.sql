SELECT DISTINCT ON (model) lower(string_split(file_path, '/')[-1][:-5]) AS model, file_path AS sql_path,
       count(*) OVER (PARTITION BY model) AS copies, coalesce(file_text, '') AS sql_text
FROM project_files
WHERE file_path ILIKE '%.sql' AND file_path NOT LIKE '%target%/%' AND file_path NOT LIKE '%.dbt%/%'
ORDER BY file_path

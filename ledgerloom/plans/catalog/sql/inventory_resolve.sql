WITH entries AS (
    SELECT DISTINCT ON (table_key) lower(trim(table_name, ' ')) AS table_key, row_id,
           if(trim(database_name, ' ') IN ('', 'nan'), NULL, upper(trim(database_name, ' '))) AS listed_database,
           if(trim(schema_name, ' ') IN ('', 'nan'), NULL, upper(trim(schema_name, ' '))) AS listed_schema
    FROM sheet_rows
    WHERE sheet = 'inventory' AND table_key <> ''
    ORDER BY row_id DESC
)
SELECT DISTINCT ON (table_key)
       table_key, row_id, listed_database AS database_name, listed_schema AS schema_name, table_id,
       CASE WHEN listed_database || listed_schema IS NULL THEN 'no_location' WHEN table_id IS NULL THEN 'no_table'
            WHEN ddl IS NULL THEN 'no_ddl' ELSE 'ok' END AS status
FROM entries
LEFT JOIN warehouse_tables AS t ON lower(t.table_name) = table_key
    AND lower(t.database_name) = lower(listed_database) AND lower(t.schema_name) = lower(listed_schema)
ORDER BY table_id

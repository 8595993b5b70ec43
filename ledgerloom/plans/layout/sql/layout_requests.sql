SELECT row_id,
       regexp_extract_all(coalesce(partition_by_column, ''), '[^, ]([^,]*[^, ])?') AS partition_columns,
       regexp_extract_all(coalesce(clustered_by_column, ''), '[^, ]([^,]*[^, ])?') AS cluster_columns,
       partition_columns[1] AS partition_column,
       CASE WHEN regexp_matches(lower(partition_column), 'time|ts|stamp') OR partition_column NOT ILIKE '%date%'
            THEN 'TIMESTAMP' WHEN partition_column IS NOT NULL THEN 'DATE' END AS partition_type,
       len(partition_columns || cluster_columns)::INT AS score
FROM sheet_rows
WHERE sheet = 'layout'

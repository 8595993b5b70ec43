-- uses: column_definitions
SELECT database_name, schema_name, count(DISTINCT table_id) AS table_count,
       count(*) FILTER (ddl IS NULL) AS tables_without_ddl, count(column_name) AS column_count,
       count(*) FILTER (description <> '') AS described_columns,
       count(*) FILTER (policy_tag = 'policy/amber') AS amber_columns,
       count(*) FILTER (policy_tag = 'policy/red') AS red_columns,
       count(column_name) - count(policy_tag) AS unprotected_columns,
       count(*) FILTER (list_has_all(tag_values, ['red', 'amber'])) AS red_as_amber_columns
FROM warehouse_tables LEFT JOIN column_definitions USING (table_id)
GROUP BY ALL

-- uses: inventory_resolve, column_definitions
SELECT database_name, schema_name, model_position::INT AS model_position, table_key AS model, position,
       column_name, tags
FROM (
    SELECT *, row_number() OVER (PARTITION BY database_name, schema_name ORDER BY row_id) AS model_position
    FROM inventory_resolve WHERE status = 'ok'
) JOIN column_definitions USING (table_id)
